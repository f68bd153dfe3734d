"""Wrapper induction: union-free regular expressions over the token streams of a host's pages.

Follows Crescenzi, Mecca and Merialdo (2001). The first page is the initial wrapper, and each
subsequent page is aligned with it. Text mismatches become slots, consecutive repeats of a token
sequence become repeated groups, and any other mismatch becomes an optional group.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

from starmart.llm.markup import CLOSE_TOKEN, Block, tokens

TEXT, LINKS, GROUP, PAGE, RARE = "#text", "#links", "#group", "#page", "#rare"

# Elements nested deeper than this are flattened into their parent; their text is preserved.
_MAX_DEPTH = 60
_MAX_GROUP_LENGTH = 4

# Any text shared by this many distinct articles is boilerplate, so slots need not track more.
MIN_ARTICLES = 20


class Term:
    """A wrapper tree node (text slot, element or group) with its occurrence statistics."""

    __slots__ = (
        "symbol",
        "opening",  # token path to the first text, used as the key for matching terms
        "optional",
        "repeated",
        "pages",  # number of pages containing this term
        "visits",  # total number of occurrences
        "chars",
        "link_chars",
        "fixed",  # slots only: hashes of the blocks common to all pages containing the slot
        "articles",  # slots only: digests of the distinct articles on those pages
        "children",
        "blocks",  # single-page slots only: the text blocks
        "model",  # single-page terms only: the matching wrapper term
    )
    _STORED = __slots__[:-3]

    def __init__(
        self, symbol: str, children: list[Term], block: Block | None = None
    ) -> None:
        self.symbol = self.opening = symbol
        if symbol == GROUP:
            self.opening = "|".join(child.opening for child in children)
        elif children and symbol not in ("p", "li"):
            self.opening = f"{symbol}>{children[0].opening}"
        self.optional = False
        self.repeated = symbol == GROUP
        self.pages = self.visits = 1
        self.chars, self.link_chars = (
            (len(block.text), block.link_chars) if block else (0, 0)
        )
        self.fixed: list[int] | None = None
        self.articles: list[int] = []
        self.children = children
        self.blocks = [block] if block else []
        self.model: Term | None = None

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        text = {TEXT: TEXT, LINKS: LINKS, GROUP: inner, PAGE: inner}.get(self.symbol)
        text = f"<{self.symbol}>{inner}</>" if text is None else text
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text

    def walk(self) -> Iterator[Term]:
        """Yield this term and all of its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def fixed_hashes(self) -> list[int]:
        """Return `fixed`, computing it lazily for a single page."""
        if self.fixed is None:
            self.fixed = sorted(map(block_hash, self.blocks))
        return self.fixed

    def dumps(self) -> str:
        """Serialize the wrapper to JSON."""

        def serialize(term: Term) -> list:
            term.fixed_hashes()
            return [
                *(getattr(term, name) for name in self._STORED),
                *map(serialize, term.children),
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> Term:
        """Deserialize a wrapper from the JSON produced by `dumps`."""

        def deserialize(values: list) -> Term:
            term = cls(values[0], list(map(deserialize, values[len(cls._STORED) :])))
            for name, value in zip(cls._STORED, values):
                setattr(term, name, value)
            return term

        return deserialize(json.loads(text))


def block_hash(block: Block) -> int:
    """Hash a block's text."""
    return zlib.crc32(block.text.encode())


def parse_page(page: str) -> Term:
    """Parse a single page into a term tree, collapsing consecutive repeats.

    The whole page is treated as the article until `main_text.mark_articles` narrows it down.
    """
    articles = [zlib.crc32(page.encode())]
    open_elements: list[tuple[str, list[Term]]] = [(PAGE, [])]
    flattened_depth = 0
    for token in tokens(page):
        if token is CLOSE_TOKEN and flattened_depth:
            flattened_depth -= 1
        elif token is CLOSE_TOKEN:
            symbol, children = open_elements.pop()
            if children:
                _append(open_elements[-1][1], Term(symbol, children))
        elif isinstance(token, Block):
            symbol = LINKS if 2 * token.link_chars > len(token.text) else TEXT
            slot = Term(symbol, [], token)
            slot.articles = articles
            _append(open_elements[-1][1], slot)
        elif len(open_elements) > _MAX_DEPTH:
            flattened_depth += 1
        else:
            open_elements.append((token, []))
    return Term(*open_elements[0])


def generalize_wrapper(wrapper: Term, sample: Term, same_page: bool = False) -> None:
    """Generalize `wrapper` in place to also match `sample`, which must not be reused afterwards."""
    wrapper.visits += sample.visits
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.pages += 0 if same_page else sample.pages
    if not wrapper.children:
        wrapper.chars += sample.chars
        wrapper.link_chars += sample.link_chars
        if same_page:
            wrapper.blocks += sample.blocks
        else:
            _merge_slot(wrapper, sample)
        return
    merged = []
    for wrapper_term, sample_term in _align_children(wrapper, sample):
        if wrapper_term and sample_term:
            generalize_wrapper(wrapper_term, sample_term, same_page)
        else:
            (wrapper_term or sample_term).optional = True
        merged.append(wrapper_term or sample_term)
    wrapper.children = merged


def apply_wrapper(page: Term, wrapper: Term) -> None:
    """Copy wrapper statistics to the matching terms of `page`. Unmatched terms are unchanged."""
    page.model = wrapper
    page.repeated |= wrapper.repeated
    page.pages, page.visits, page.fixed = wrapper.pages, wrapper.visits, wrapper.fixed
    page.chars, page.link_chars, page.articles = (
        wrapper.chars,
        wrapper.link_chars,
        wrapper.articles,
    )
    if page.children:
        pairs = [
            (term, wrapper_term)
            for term, wrapper_term in _align_children(page, wrapper)
            if term
        ]
        page.children = [term for term, _ in pairs]
        for term, wrapper_term in pairs:
            if wrapper_term:
                apply_wrapper(term, wrapper_term)


def _merge_slot(slot: Term, other: Term) -> None:
    """Merge `other` into `slot`: intersect their fixed blocks and union their articles."""
    if slot.fixed_hashes() and slot.fixed != other.fixed_hashes():
        slot.fixed = sorted((Counter(slot.fixed) & Counter(other.fixed)).elements())
    # Without fixed blocks, it only matters whether there was more than one article.
    article_limit = MIN_ARTICLES if slot.fixed else 2
    slot.articles = sorted({*slot.articles, *other.articles})[:article_limit]


def _append(terms: list[Term], term: Term) -> None:
    """Append a term, merging the trailing terms into the preceding ones if they repeat them."""
    if terms and terms[-1].opening == term.opening:
        generalize_wrapper(terms[-1], term, same_page=True)
        terms[-1].repeated = True
        return
    if (
        terms
        and terms[-1].symbol == GROUP
        and terms[-1].children[-1].opening == term.opening
    ):
        return _append(terms[-1].children, term)
    terms.append(term)
    for width in range(2, min(_MAX_GROUP_LENGTH + 1, len(terms))):
        previous = terms[-width - 1]
        if not previous.opening.endswith(term.opening) or terms[-width].symbol == GROUP:
            continue
        candidate = Term(GROUP, terms[-width:])
        if previous.opening == candidate.opening:
            del terms[-width:]
        elif (
            previous := Term(GROUP, terms[-2 * width : -width])
        ).opening == candidate.opening:
            terms[-2 * width :] = [previous]
        else:
            continue
        return generalize_wrapper(previous, candidate, same_page=True)


def _align_children(left: Term, right: Term) -> list[tuple[Term | None, Term | None]]:
    """Align the children of two terms in order, pairing unmatched children with None."""
    left_terms = left.children
    right_terms = right.children
    if [term.opening for term in left_terms] == [term.opening for term in right_terms]:
        return list(zip(left_terms, right_terms))
    pairs = _align_by_keys(
        _wrap_single_occurrences(left_terms, right_terms),
        _wrap_single_occurrences(right_terms, left_terms),
        ("opening", "symbol"),
    )
    return _pair_reordered_optionals(list(pairs))


def _pair_reordered_optionals(
    pairs: list[tuple[Term | None, Term | None]],
) -> list[tuple[Term | None, Term | None]]:
    """Match out-of-order optional terms, since a host's templates are in page arrival order."""
    unmatched_left = {left.opening: left for left, right in pairs if not right}
    matches = {}
    for left, right in pairs:
        if not left and (candidate := unmatched_left.get(right.opening)):
            if candidate.optional or right.optional:
                matches.setdefault(candidate, right)
    moved = set(matches.values())
    return [
        (left, matches.get(left, right)) for left, right in pairs if right not in moved
    ]


def _wrap_single_occurrences(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group each sequence in `terms` that matches a repeated group in `other_terms`."""
    terms = list(terms)
    for opening, width in {
        t.opening: len(t.children) for t in other_terms if t.symbol == GROUP
    }.items():
        for start in reversed(range(len(terms) - width + 1)):
            if (
                candidate := Term(GROUP, terms[start : start + width])
            ).opening == opening:
                terms[start : start + width] = [candidate]
    return terms


def _align_by_keys(
    left_terms: list[Term], right_terms: list[Term], keys: tuple[str, ...]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align terms on the first key, then recursively align unmatched runs on the remaining keys."""
    if not (keys and left_terms and right_terms):
        yield from ((term, None) for term in left_terms)
        yield from ((None, term) for term in right_terms)
        return
    sequences = (
        [getattr(term, keys[0]) for term in side] for side in (left_terms, right_terms)
    )
    for tag, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *sequences
    ).get_opcodes():
        runs = left_terms[left_start:left_end], right_terms[right_start:right_end]
        yield from zip(*runs) if tag == "equal" else _align_by_keys(*runs, keys[1:])
