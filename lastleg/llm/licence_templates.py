"""Confirm that a sentence states a licence by aligning its words, in order, against templates.

A template is either an excerpt of a licence's notice or full text, most of whose words must match, or a grant pattern
with a placeholder for any licence name. Licence names outside a grant and negated grants do not count as matches.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa

from lastleg.llm.licence_families import RIGHTS_RESERVED_NOTICE, LicenceFamily
from lastleg.llm.licence_words import NEGATIONS, NUMBER_TOKEN, normalize_spellings

UNKNOWN = "unknown"
_WORD_PATTERN = re.compile(rb"[a-z0-9]+")
_CLAUSE_BREAK_PATTERN = re.compile(rb"[,;:(|]|\s[-/]\s")
# Maximum distance, in words, at which a negation or an "All rights reserved" line is associated with a grant.
_CONTEXT_WORDS = 40
# Length, in words, of the template n-grams that seed an alignment.
_SEED_WORDS = 3
_NEGATION_AND_HEDGE_WORDS = NEGATIONS | {
    "if",
    "whether",
    "would",
    "should",
    "could",
    "might",
    "wish",
    "refuse",
    "refused",
    "refuses",
}

# Grant patterns match a sentence's tokens, each followed by a space. Licence names appear as "N", short names as "S".
_GRANT_VERBS = (
    r"(?:re|sub)?licens\w+|releas\w+|(?:re)?distribut\w+|available|publish\w*|provided?|offer\w*|shar\w+|(?:re)?used?"
    r"|cop(?:y|ied)|modif\w+|placed?|put|open|sourced?|free|ship\w*|suppli\w+|issued|reproduced|comes?|falls?"
    r"|is|are|can|may"
)
_FILLER_WORDS = (
    rf"the|an?|either|both|terms|conditions|and|of|version|v|{NUMBER_TOKEN}"
    r"|gnu|new|revised|simplified|modified|permissive|open|source|standard"
)
_LEAD_IN_PHRASES = (
    rf"(?:{_GRANT_VERBS}) (?:\S+ ){{0,12}}?under|(?:governed|covered) by|(?:subject|according|pursuant) to|in accordance with"
    r"|license[sd]?(?: identifier| is| as| with| expression| osi approved)?"
    r"|(?:uses|carries|comes with|ships with)(?= (?:the |an? )?N)"
)
_LEAD_IN = rf"(?<!\S)(?:{_LEAD_IN_PHRASES}) (?:(?:{_FILLER_WORDS}) ){{0,8}}"
_NAME_SEQUENCE = rf"[NS] (?:(?:(?:{_FILLER_WORDS}|or|later|only|licenses?|under) ){{0,8}}[NS] ){{0,8}}"
_VERSION_SUFFIX = rf"(?:(?:version|v|{NUMBER_TOKEN}|or later|only|international|unported|license) ){{0,8}}"
_NAME_STOPWORDS = r"the|an?|this|that|these|such|any|its|same|other|terms|conditions|of|under|in|to|by|or|licenses?|[NS]"
_GRANT_PATTERN = re.compile(
    rf"{_LEAD_IN}{_NAME_SEQUENCE}|{_NAME_SEQUENCE}{_VERSION_SUFFIX}(?:licensed|applies|covers this) "
)
_CREDIT_PATTERN = re.compile(
    rf"(?<!\S)(?:the )?N {_VERSION_SUFFIX}(?:[NS] {_VERSION_SUFFIX})?(?:via (?:\S+ ){{1,3}})?$"
)
_UNLISTED_GRANT_PATTERN = re.compile(
    rf"{_LEAD_IN}(?:(?!(?:{_NAME_STOPWORDS}) )\S+ ){{1,6}}license "
)


class TemplateMatch(NamedTuple):
    """A span of words matching a template.

    ``share`` is the fraction of the template matched, and ``kind`` is grant, notice, terms or reservation.
    """

    family: str
    kind: str
    share: float
    words: range


class _Template(NamedTuple):
    family: str
    kind: str
    words: tuple[str, ...]


class _Token(NamedTuple):
    """A word, or a placeholder for a licence name in ``family``. ``words`` holds the word indices it covers."""

    text: str
    family: str | None
    words: range


class TokenizedText:
    """The normalized words of a text and their byte offsets."""

    def __init__(self, text: str) -> None:
        self.data = text.encode()
        matches = list(_WORD_PATTERN.finditer(self.data.lower()))
        self.starts = [match.start() for match in matches]
        self._ends = [match.end() for match in matches]
        self.words = tuple(
            normalize_spellings(
                pa.array([match[0].decode() for match in matches], pa.string())
            ).to_pylist()
        )

    def words_in(self, start_byte: int, n_bytes: int) -> range:
        """Return the indices of the words that start within a byte range."""
        return range(
            bisect_left(self.starts, start_byte),
            bisect_left(self.starts, start_byte + n_bytes),
        )

    def gap_before(self, index: int) -> bytes:
        """Return the bytes between the previous word and the word at ``index`` (or the end of the text)."""
        return self.data[
            self._ends[index - 1] if index else 0 : (
                self.starts[index] if index < len(self.words) else None
            )
        ]

    def is_capitalised(self, index: int) -> bool:
        """Return whether the word at ``index`` starts with an uppercase letter."""
        return chr(self.data[self.starts[index]]).isupper()

    def clause_start(self, index: int, sentence: range) -> int:
        """Return the start index of the clause containing the word at ``index``."""
        lower_bound = max(min(sentence.start, index), index - _CONTEXT_WORDS)
        return next(
            filter(self._starts_clause, range(index, lower_bound, -1)), lower_bound
        )

    def _starts_clause(self, index: int) -> bool:
        gap = self.gap_before(index)
        starts_capitalised_line = b"\n" in gap and self.is_capitalised(index)
        return (
            starts_capitalised_line
            or self.words[index] == "but"
            or bool(_CLAUSE_BREAK_PATTERN.search(gap))
        )


class TemplateMatcher:
    """Match sentences against the templates of the given licence families."""

    def __init__(self, families: Mapping[str, LicenceFamily]) -> None:
        self._cites = {
            name: {UNKNOWN, *family.cites} for name, family in families.items()
        }
        self._names: dict[tuple[str, ...], tuple[str, str]] = {}
        self._by_seed: dict[tuple[str, ...], set[_Template]] = {}
        for name, family in families.items():
            versioned_names = (f"{short_name}v1" for short_name in family.short_names)
            for placeholder, aliases in (
                ("S", family.short_names),
                ("N", (*family.names, *versioned_names)),
            ):
                self._names |= {
                    TokenizedText(alias).words: (placeholder, name) for alias in aliases
                }
            for text in (*family.notices, *family.terms):
                kind = (
                    "terms"
                    if text in family.terms
                    else "reservation" if text == RIGHTS_RESERVED_NOTICE else "notice"
                )
                template = _Template(name, kind, TokenizedText(text).words)
                for seed in _extract_seed_ngrams(template.words):
                    self._by_seed.setdefault(seed, set()).add(template)
        self._longest_name = max(map(len, self._names), default=0)

    def statements(
        self, doc: TokenizedText, sentence: range, min_share: float
    ) -> list[TemplateMatch]:
        """Return the template matches that overlap a sentence.

        An alignment that reaches ``min_share`` claims its words. Shorter alignments are dropped if at least half of
        their words are already claimed.
        """
        seeds = _extract_seed_ngrams(doc.words[sentence.start : sentence.stop])
        candidates = sorted(
            {template for seed in seeds for template in self._by_seed.get(seed, ())}
        )
        alignments = filter(
            None, (self._align(doc, sentence, template) for template in candidates)
        )
        matches = list(self._grants(doc, sentence))
        claimed_words = set()
        for _, match in sorted(
            alignments, key=lambda alignment: (-alignment[0], -alignment[1].share)
        ):
            if 2 * len(claimed_words.intersection(match.words)) < len(match.words):
                matches.append(match)
                claimed_words.update(match.words if match.share >= min_share else ())
        return matches

    def incidental(
        self, matches: Sequence[TemplateMatch], min_share: float
    ) -> set[TemplateMatch]:
        """Return the matches that belong to another statement: its copyright line, or licences its full text cites."""
        confirmed = [match for match in matches if match.share >= min_share]
        full_text_families = {
            match.family for match in confirmed if match.kind == "terms"
        }
        cited_families = {
            family for name in full_text_families for family in self._cites[name]
        } - full_text_families
        reservations = [match for match in matches if match.kind == "reservation"]
        reservation_families = {match.family for match in reservations}
        grant_indices = {
            index
            for match in confirmed
            if match.family not in reservation_families
            for index in match.words
        }

        def is_near_grant(span: range) -> bool:
            return not grant_indices.isdisjoint(
                range(span.start - _CONTEXT_WORDS, span.stop + _CONTEXT_WORDS)
            )

        copyright_lines = {
            match
            for match in reservations
            if full_text_families or is_near_grant(match.words)
        }
        return copyright_lines | {
            match for match in matches if match.family in cited_families
        }

    def _marks(self, words: tuple[str, ...], span: range) -> Iterator[_Token]:
        """Yield tokens in order, replacing the longest licence name at each position with a single placeholder."""
        pos = span.start
        while pos < span.stop:
            ngrams = (
                words[pos:end]
                for end in range(min(pos + self._longest_name, span.stop), pos, -1)
            )
            ngram = next(
                (ngram for ngram in ngrams if ngram in self._names),
                words[pos : pos + 1],
            )
            yield _Token(
                *self._names.get(ngram, (words[pos], None)),
                range(pos, pos + len(ngram)),
            )
            pos += len(ngram)

    def _grants(self, doc: TokenizedText, sentence: range) -> Iterator[TemplateMatch]:
        if not sentence or b"?" in doc.gap_before(sentence.stop):
            return
        tokens = list(self._marks(doc.words, sentence))
        masked_text = "".join(f"{token.text} " for token in tokens)
        offsets = [0, *accumulate(len(token.text) + 1 for token in tokens)]
        for pattern in (_GRANT_PATTERN, _CREDIT_PATTERN, _UNLISTED_GRANT_PATTERN):
            for match in pattern.finditer(masked_text):
                matched_tokens = tokens[
                    bisect_left(offsets, match.start()) : bisect_left(
                        offsets, match.end()
                    )
                ]
                span = range(
                    matched_tokens[0].words.start, matched_tokens[-1].words.stop
                )
                families = {token.family for token in matched_tokens if token.family}
                # Require capitalisation to distinguish a named licence from a generic permit.
                if pattern is _UNLISTED_GRANT_PATTERN:
                    families = (
                        {UNKNOWN} if any(map(doc.is_capitalised, span[-2:])) else set()
                    )
                # A credit has no verb, so it must be a standalone clause.
                clause_start = doc.clause_start(span.start, sentence)
                is_negated_or_hedged = not _NEGATION_AND_HEDGE_WORDS.isdisjoint(
                    doc.words[clause_start : span.stop]
                )
                if (
                    clause_start == span.start
                    if pattern is _CREDIT_PATTERN
                    else not is_negated_or_hedged
                ):
                    yield from (
                        TemplateMatch(family, "grant", 1.0, span)
                        for family in sorted(families)
                    )

    def _align(
        self, doc: TokenizedText, sentence: range, template: _Template
    ) -> tuple[int, TemplateMatch] | None:
        """Align a template around its longest contiguous match in the sentence, regardless of line wrapping.

        Return the number of aligned words and the match, or ``None`` if it is negated or lacks the template's
        licence name.
        """
        words, template_words = doc.words, template.words
        seed = SequenceMatcher(
            None, words, template_words, autojunk=False
        ).find_longest_match(sentence.start, sentence.stop)
        window_start = max(seed.a - seed.b - len(template_words) // 4, 0)
        window = words[
            window_start : seed.a
            - seed.b
            + len(template_words)
            + len(template_words) // 4
        ]
        *blocks, _ = SequenceMatcher(
            None, window, template_words, autojunk=False
        ).get_matching_blocks()
        span = range(
            window_start + blocks[0].a, window_start + blocks[-1].a + blocks[-1].size
        )

        def mentions_family(text: tuple[str, ...], search_span: range) -> bool:
            return any(
                token.family == template.family
                for token in self._marks(text, search_span)
            )

        # GNU notices differ only in the licence name, and a negated notice by a single word, so check both explicitly.
        with_lead_in = words[
            max(span.start - 1, doc.clause_start(span.start, sentence)) : span.stop
        ]
        is_negated = sum(word in NEGATIONS for word in with_lead_in) > sum(
            word in NEGATIONS for word in template_words
        )
        if is_negated or (
            mentions_family(template_words, range(len(template_words)))
            and not mentions_family(words, span)
        ):
            return None
        n_aligned = sum(block.size for block in blocks)
        return n_aligned, TemplateMatch(
            template.family, template.kind, n_aligned / len(template_words), span
        )


def _extract_seed_ngrams(words: tuple[str, ...]) -> set[tuple[str, ...]]:
    return {words[i : i + _SEED_WORDS] for i in range(len(words) - _SEED_WORDS + 1)}
