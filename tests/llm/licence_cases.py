"""Synthetic test sentences for the licence scan, all worded differently from its training examples."""

from itertools import product

LICENCE_FAMILY_BY_NAME = {
    "MIT License": "MIT",
    "MIT licence": "MIT",
    "Apache License 2.0": "Apache",
    "BSD 2-Clause License": "BSD",
    "ISC license": "ISC",
    "Mozilla Public License 2.0": "MPL",
    "GNU General Public License": "GPL",
    "GPLv2": "GPL",
    "GNU LGPL": "LGPL",
    "GNU Affero General Public License v3": "AGPL",
    "CC BY 4.0 license": "CC-BY",
    "Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
    "CC BY-NC 3.0 licence": "CC-BY-NC",
    "Eclipse Public License": "unknown",
    "Zope Public License 2.1": "unknown",
    "Fair Widget License": "unknown",
}
GRANT_TEMPLATES = (
    "The examples in this book are offered under the {}.",
    "Feel free to reuse my snippets under the {}.",
    "This theme is supplied under the terms and conditions of the {}.",
    "Both client and server ship under the {}.",
    "Redistribution of the firmware is governed by the {}.",
    "Licence: {}",
    "Unless stated otherwise, these notes are licensed under the {}.",
    "The whole toolkit falls under the {}.",
    "The author has published the engine under the {}, with no support.",
    "You are allowed to modify the maps under the {}.",
    "Source files are covered by the {} (see COPYING).",
    "It was relicensed under the {} last spring.",
    "Everything in the docs folder may be copied under the {}.",
    "We are happy to make the dataset available to everyone under the {}.",
    "This tutorial and its figures are shared under the terms of the {}.",
    "The compiler itself is open-sourced under the {}.",
    "Contributions are accepted and distributed under the {}.",
    "Your use of these fonts is subject to the {}.",
    "Code license: {}",
    "The song samples were issued under the {} by their makers.",
    "This add-on carries the {}.",
    "Anyone can build on this design under the {}.",
)
NON_GRANT_TEMPLATES = (
    "My neighbour keeps talking about the {}.",
    "The {} is shorter than most contracts.",
    "Students must summarise the {} by Friday.",
    "The icons are not distributed under the {}.",
    "This driver was never released under the {}.",
    "Is the kernel licensed under the {}?",
    "A blog post praised the {} for its clarity.",
    "We decided against the {} after a long meeting.",
    "Few people have ever read the {}.",
    "The committee translated the {} into Polish.",
    "His thesis criticises the {} at length.",
    "Nothing in this archive is covered by the {}.",
    "The {} turned twenty this year.",
    "Why would anyone publish a novel under the {}?",
    "If the game were released under the {}, fans could fix it.",
    "The logo isn't licensed under the {}.",
    "Two judges disagreed about the meaning of the {}.",
    "She printed the {} and pinned it to the wall.",
)
LABELLED_CASES = {
    template.format(name): family if template in GRANT_TEMPLATES else "none"
    for template, (name, family) in product(
        GRANT_TEMPLATES + NON_GRANT_TEMPLATES, LICENCE_FAMILY_BY_NAME.items()
    )
}
HARD_CASES = {
    "License: MIT": ["MIT"],
    "Licensed under MIT.": ["MIT"],
    "Licensed under GPLv3.": ["GPL"],
    '{"name": "widget", "version": "1.2.0", "license": "ISC"}': ["ISC"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "This project is not released under the MIT License.": [],
    "I dislike the GNU General Public License and never use it.": [],
    "The engine grew to 1600 cc by 1975.": [],
    "This work is not dedicated to the public domain.": [],
    "Licensed under the Eclipse Public License 2.0.": ["unknown"],
    "The tool is not free. It does not run on phones. The manual is released under CC BY 4.0.": [
        "CC-BY"
    ],
}
