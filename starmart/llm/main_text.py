"""Main content extraction by selecting the wrapper slots that contain the article.

The article is the part of the template that directly contains the most non-link text varying
between pages. Because the wrapper's statistics are averaged over the host, very short articles are
still found, and long reader comments are not mistaken for articles.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import takewhile

from starmart.llm.markup import BOILERPLATE_MARKER, Block
from starmart.llm.wrappers import (
    MIN_ARTICLES,
    GROUP,
    PAGE,
    RARE,
    TEXT,
    Term,
    block_hash,
)

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre", "blockquote"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl", "li", "dt", "dd"}
_FIGURE_AND_TABLE_TAGS = {"figure", "table"}
_LAYOUT_TAGS = {"div", "form", "section", "article", "main"}

# Template text must be identical in all articles with its slot, and in at least this many distinct ones.
# Articles often begin or end the same way, so plain paragraphs and headings need more evidence.
_TEMPLATE_ARTICLES = 3
_TEMPLATE_ARTICLES_FOR_PARAGRAPHS = MIN_ARTICLES

# Template text gets a small nonzero weight, since all of a host's pages may duplicate one article.
_TEMPLATE_WEIGHT = 0.05

# If titles never vary, a slot with more fixed blocks is a duplicated article and gets full weight.
_NOTICE_BLOCKS = 8


def extract_main_text(page: Term) -> str:
    """Return the article's blocks joined by spaces. `page` may have been matched with a wrapper."""
    _, path = max(
        _score_candidates([page], 1, _titles_vary(page)),
        key=lambda candidate: candidate[0],
    )
    slots = [
        pair
        for term in _expand_to_article(path)
        for pair in _iter_content_slots(term, page, path)
    ]
    blocks = [block for slot, _ in slots for block in slot.blocks]
    varying_blocks = [
        block for slot, parent in slots for block in _get_varying_blocks(slot, parent)
    ]
    # If most of the article looks like template text, the host's pages are duplicates, so keep it.
    if 2 * _text_length(varying_blocks) >= _text_length(blocks):
        blocks = varying_blocks
    if blocks and not any(_tag(parent) == "h1" for _, parent in slots):
        body = max((slot for slot, _ in slots), key=lambda slot: slot.pages)
        blocks += _find_title(page, body, before=min(blocks).number)
    return " ".join(block.text for block in sorted(blocks))


def mark_articles(page: Term) -> Term:
    """Tag each slot of a single page with its article's fingerprint, so duplicates count once.

    Without a wrapper, the top-scoring container may be a long notice. Each slot therefore gets the
    fingerprint of the top-scoring container whose region includes it, which is the article if the
    slot is extracted.
    """
    visited, best_fingerprint = set(), None
    for _, path in sorted(
        _score_candidates([page], 1, True), key=lambda candidate: -candidate[0]
    ):
        if path[-1] in visited:
            continue
        fingerprint = _fingerprint_article(path[-1], page)
        best_fingerprint = fingerprint if best_fingerprint is None else best_fingerprint
        stack = [(term, fingerprint) for term in _expand_to_article(path)]
        while stack:
            term, article_id = stack.pop()
            if term not in visited:
                visited.add(term)
                # An h1 title may be outside its article's container.
                article_id += best_fingerprint if _tag(term) == "h1" else 0
                term.articles = [] if term.children else [article_id]
                stack += [(child, article_id) for child in term.children]
    return page


def build_summary_slot(terms: list[Term], wrapper: Term) -> Term:
    """Build a slot that matches nothing but adds as much to its container's score as `terms`."""
    slot = Term(RARE, [])
    slot.optional = True
    slot.chars = sum(
        part.chars - part.link_chars
        for part in _iter_text_parts(Term(PAGE, terms), wrapper)
    )
    return slot


def _fingerprint_article(container: Term, page: Term) -> int:
    """Hash the headings and longest blocks, which duplicates share even if a date or counter differs."""
    texts = [
        block.text
        for slot in _iter_text_parts(container, page)
        for block in slot.blocks
    ]
    headings = (term for term in container.children if _tag(term) in _HEADING_TAGS)
    hash_inputs = [
        block.text for term in headings for slot in term.walk() for block in slot.blocks
    ]
    remaining_chars = sum(map(len, texts)) / 2
    for text in sorted(texts, key=len, reverse=True):
        if remaining_chars < 0:
            break
        hash_inputs.append(text)
        remaining_chars -= len(text)
    return zlib.crc32("\n".join(hash_inputs).encode())


def _tag(term: Term) -> str:
    return term.symbol.partition(" ")[0]


def _text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _contains_tag(term: Term, *tags: str) -> bool:
    return any(_tag(node) in tags for node in term.walk())


def _mean_non_link_chars(term: Term) -> float:
    """Return the mean number of non-link characters in `term` per page."""
    return sum((node.chars - node.link_chars) / node.pages for node in term.walk())


def _is_boilerplate(term: Term, page: Term) -> bool:
    """Return whether `term` is marked as boilerplate and is not a layout element around the article.

    Such an element may be marked because it is a form, or is named after its other content.
    """
    if not term.symbol.startswith(BOILERPLATE_MARKER):
        return False
    if _tag(term)[1:] not in _LAYOUT_TAGS:
        return True
    subtree_tags = set(map(_tag, term.walk()))
    if "main" in subtree_tags or (
        _contains_all_text(term, page) and subtree_tags & _HEADING_TAGS
    ):
        return False
    return "h1" not in subtree_tags or 2 * _mean_non_link_chars(
        term
    ) < _mean_non_link_chars(page)


def _contains_all_text(term: Term, page: Term) -> bool:
    """Return whether `term` contains all of the page's text."""
    while page is not term and len(page.children) == 1:
        (page,) = page.children
    return page is term


def _is_record(term: Term) -> bool:
    """Return whether `term` is a repeated multi-field container, such as a reader comment or teaser.

    Article sections have the same structure, but start with an h2 that is not a link.
    """
    if not term.repeated or len(term.children) < 2:
        return False
    first_child = term.children[0]
    is_section = _tag(first_child) == "h2" and first_child.opening.endswith(TEXT)
    return _tag(term) in ("article", "li") or (_tag(term) == "div" and not is_section)


def _get_varying_blocks(slot: Term, parent: Term) -> list[Block]:
    is_plain_paragraph = parent.symbol in _PARAGRAPH_TAGS
    min_articles = (
        _TEMPLATE_ARTICLES_FOR_PARAGRAPHS if is_plain_paragraph else _TEMPLATE_ARTICLES
    )
    if len(slot.articles) < min_articles or not slot.fixed:
        return slot.blocks
    fixed_hashes = set(slot.fixed)
    return [block for block in slot.blocks if block_hash(block) not in fixed_hashes]


def _titles_vary(page: Term) -> bool:
    return any(not slot.fixed for slot in _iter_heading_slots(page, "h1", "h2"))


def _score_candidates(
    path: list[Term], boost: float, titles_vary: bool
) -> Iterator[tuple[float, list[Term]]]:
    """Score the last container in `path` and its descendants by their own text length per visit."""
    container = path[-1]
    if _tag(container) in ("article", "main") and not container.repeated:
        boost *= 100 if _contains_tag(container, "h1") else 3
    model = container.model or container
    weighted_chars = 0.0
    for slot in _iter_text_parts(model, path[0]):
        is_template = slot.pages > 1 and len(slot.fixed) * slot.pages >= slot.visits
        is_template = is_template and (titles_vary or len(slot.fixed) <= _NOTICE_BLOCKS)
        weighted_chars += (slot.chars - slot.link_chars) * (
            _TEMPLATE_WEIGHT if is_template else 1
        )
    yield boost * weighted_chars / model.visits, path
    for term in _iter_text_parts(container, path[0]):
        if term.children:
            yield from _score_candidates([*path, term], boost, titles_vary)


def _iter_text_parts(container: Term, page: Term) -> Iterator[Term]:
    """Yield the slots of a container's running text, and the nested containers that interrupt it."""
    for term in container.children:
        if term.children and _is_boilerplate(term, page):
            continue
        yield from (
            _iter_text_parts(term, page)
            if term.children and _is_running_text(term)
            else [term]
        )


def _is_running_text(term: Term) -> bool:
    """Return whether `term` is part of its container's running text."""
    if term.symbol == GROUP or (_tag(term) in _PROSE_TAGS and not _is_record(term)):
        return True
    return term.repeated and not any(child.children for child in term.children)


def _expand_to_article(path: list[Term]) -> list[Term]:
    """Expand the selected container to its enclosing article, or to include its related siblings."""
    for term in reversed(path):
        if _tag(term).lstrip(BOILERPLATE_MARKER) == "article":
            return [term]
    for depth, term in enumerate(path):
        if term.repeated and not _contains_tag(term, "h1"):
            return [path[depth - 1]]
    body = path[-1]
    if len(path) == 1 or body not in (siblings := path[-2].children):
        return [body]
    matching_siblings = [term for term in siblings if term.symbol == body.symbol]
    region = [body] if body.symbol in ("div", "td") else matching_siblings
    return region + [
        term for term in _find_lead_and_figures(body, siblings) if term not in region
    ]


def _find_lead_and_figures(body: Term, siblings: list[Term]) -> list[Term]:
    """Find the prose between the h1 and `body`, and the tables and figures directly after `body`."""
    tags = list(map(_tag, siblings))
    body_idx = siblings.index(body)
    if "h1" not in tags[:body_idx]:
        return []
    lead = [
        term
        for term in siblings[tags.index("h1") + 1 : body_idx]
        if _tag(term) in _PROSE_TAGS
    ]
    figures = takewhile(
        lambda term: _tag(term) in _FIGURE_AND_TABLE_TAGS, siblings[body_idx + 1 :]
    )
    return [
        term
        for term in (*lead, *figures)
        if not _is_mostly_links(term) and _has_varying_text(term)
    ]


def _has_varying_text(term: Term) -> bool:
    return any(_get_varying_blocks(slot, term) for slot in term.walk())


def _iter_content_slots(
    parent: Term, page: Term, path: list[Term]
) -> Iterator[tuple[Term, Term]]:
    """Yield each slot under `parent` with its element, skipping boilerplate, links and records."""
    for term in parent.children:
        if not term.children:
            yield term, parent
        elif term in path or _tag(term) in _PARAGRAPH_TAGS:
            yield from _iter_content_slots(term, page, path)
        elif _is_boilerplate(term, page):
            if parent is not page:
                title_tags = (
                    ("h1", "h2")
                    if _tag(term) == f"{BOILERPLATE_MARKER}header"
                    else ("h1",)
                )
                for heading in (
                    node for node in term.walk() if _tag(node) in title_tags
                ):
                    yield from _iter_content_slots(heading, page, path)
        elif not (_is_record(term) and _tag(term) != "li") and not _is_mostly_links(
            term
        ):
            yield from _iter_content_slots(term, page, path)


def _is_mostly_links(term: Term) -> bool:
    return (
        sum((2 * node.link_chars - node.chars) / node.pages for node in term.walk()) > 0
    )


def _iter_heading_slots(page: Term, *tags: str) -> Iterator[Term]:
    """Yield the slots of headings with the given tags, skipping boilerplate."""
    stack = [page]
    while stack:
        term = stack.pop()
        if _tag(term) in tags:
            yield from (slot for slot in term.walk() if not slot.children)
        elif not _is_boilerplate(term, page):
            stack += term.children


def _is_site_name(heading: Term, body: Term) -> bool:
    """Return whether a heading is constant across different articles."""
    spans_articles = heading.pages >= body.pages and len(body.articles) > 1
    return bool(heading.fixed) and (len(heading.articles) > 1 or spans_articles)


def _find_title(page: Term, body: Term, before: int) -> list[Block]:
    """Find the last h1 before the article that is not boilerplate or the site name."""
    slots = (
        slot
        for slot in _iter_heading_slots(page, "h1")
        if not _is_site_name(slot, body)
    )
    titles = [block for slot in slots for block in slot.blocks if not block.link_chars]
    return sorted(title for title in titles if title.number < before)[-1:]
