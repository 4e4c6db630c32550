"""Synthetic training sentences for the licence classifier. ``{}`` is a placeholder for a licence name."""

# Sentences that grant a named licence.
GRANT_TEMPLATES = (
    "License: {}",
    "SPDX-License-Identifier: {}",
    'license = "{}"',
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under {}",
    "{} licensed.",
    "This package is {}-licensed.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) the authors. All rights reserved. Licensed under the {}.",
    "The contents of this file are subject to the {}.",
    "All code in this repository is covered by the {}.",
    "The data set is published under {} terms.",
    "We release our models and scripts under the {}.",
    "You can use, copy and modify this library under the conditions of the {}.",
    "Everything on this site is shared under {} unless otherwise noted.",
    "The software is open source under the {} and comes with no warranty.",
    "The font is provided to you under the {}, so there is no fee.",
    "These materials may be reused in accordance with the {}.",
    "Its license is {}.",
    "The plugin is licensed as {}.",
    "This module uses the {}.",
    "The {} applies to all files in this folder.",
    "I hereby place my article under {}.",
    "The documentation is under the {}; you may not remove this note.",
    "It is free software, made available under the {}.",
)
# Filler phrases added before or after sentences of any class, so the classifier learns to ignore their words.
SENTENCE_PREFIXES = (
    "As of this year,",
    "In short,",
    "For the record,",
    "Like most of my work,",
    "With both of these tools,",
)
SENTENCE_SUFFIXES = (
    "and we are glad of it",
    "(see the file in each folder)",
    "as the author has stated",
    "with no strings attached",
    "so feel free to ask us for more",
)
# Credit lines (grants without a verb), used only with unambiguous licence names.
CREDIT_TEMPLATES = (
    "{}",
    "The {}",
    "Image: the author, {}",
    "Picture by a visitor, {}, via an archive",
    "(c) 2020, {}",
)
VERSION_SUFFIXES = ("",) * 4 + (
    ", version 2",
    ", version 3 or later",
    " 2.0",
    " v2.1",
    " 4.0",
    " 4.0 International",
    " license",
)
# Phrases inserted to negate a grant.
NEGATION_PHRASES = ("not", "not", "never", "no longer", "not yet")

# Sentences that mention a licence without granting it.
MENTION_TEMPLATES = (
    "Who wrote the {}, and why?",
    "We compared the {} with others.",
    "Critics argue that the {} is too long.",
    "The {} was first drafted many years ago.",
    "I hate the {} and avoid it where I can.",
    "Many companies prefer the {}.",
    "She gave a talk about the history of the {}.",
    "What is the difference between the {} and a contract?",
    "The court never ruled on the {}.",
    "Our lawyers read the {} twice.",
    "The {} is popular among developers.",
    "He does not like the {} at all.",
    "This article explains how the {} works.",
    "Nobody on the team understood the {}.",
    "The {} came under attack at the conference.",
    "A new draft of the {} was released on Monday.",
    "Should a beginner pick the {}?",
    "It isn't available under the {}.",
    "Not licensed under {}.",
    "They moved away from the {} long ago.",
    "Reviewers found the {} hard to follow.",
    "A chapter of the course is devoted to the {}.",
    "Some people think the {} is a bad idea.",
    "There is a long debate over the {}.",
    "The {} has a clause on patents.",
    "That clause conflicts with the {}.",
)
# Sentences that use licensing vocabulary but do not state a licence.
HARD_NEGATIVES = (
    "You need a license to drive.",
    "The bar lost its license under the new terms.",
    "The beer is brewed under license in three countries.",
    "The station operates under a temporary broadcasting license.",
    "All seats are reserved for the general public.",
    "Human rights apply to all.",
    "Some of the rights are reserved to the states.",
    "The study was released by MIT.",
    "She studied under a professor at MIT.",
    "Er kommt mit dem Zug.",
    "The Apache server is under load.",
    "The site runs on Apache 2.4 and BSD.",
    "An expat wrote to the ISC about it.",
    "The dose was raised to 20 cc by the nurse.",
    "Its motor reached 900 cc by 1960.",
    "Permission was granted to use the commons free of charge.",
    "This work is a copy of the second version.",
    "The domain is open to the public.",
    "The book is dedicated to the memory of a friend.",
    "Licensed dealers must retain a copy of the notice.",
    "He was released under the terms of the treaty.",
    "The novel was published under a false name.",
    "Grants are available under the new program.",
    "The offer is subject to the following conditions.",
    "The town is governed by a council.",
    "See the manual for more details.",
    "This software is provided as is, without warranty of any kind.",
    "You may obtain a copy of the License at the address below.",
    "Your rights under this License end if you break it.",
)
# Real licences outside the listed families, used as training examples for the "unknown" class.
UNLISTED_LICENCES = (
    "Artistic License",
    "Boost Software License",
    "Common Development and Distribution License",
    "Common Public License",
    "European Union Public License",
    "LaTeX Project Public License",
    "Microsoft Public License",
    "Server Side Public License",
    "IBM Public License",
    "GNU Free Documentation License",
    "Open Database License",
    "Open Government Licence",
    "SIL Open Font License",
    "Python Software Foundation License",
    "Academic Free License",
    "Business Source License",
    "zlib License",
    "PHP License",
)
