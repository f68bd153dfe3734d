"""Tests for wrapper inference and main-text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import html_extraction, jobs
from starmart.llm.html_extraction import extract_page_texts, infer_wrappers
from starmart.llm.main_text import extract_main_text
from starmart.llm.tables import read_table
from starmart.llm.wrappers import Term, generalize_wrapper, apply_wrapper, parse_page
from starmart.operators import joins
from tests.llm.support import collect_by_id, generate_text
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    largest_task_share,
    collect_sorted_rows,
)
from tests.support import settings as settings_of

PAGES_SCHEMA = "page_id long, url string, html string"

# Ordered from semantic to unlabelled markup. Later layouts need a wrapper to identify the content.
LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
    "<p>By someone</p></header>{body}<aside>{ad}</aside><form><label>Mail</label></form></article>"
    "<section id=comments>{comments}</section></main><footer>{notice}</footer>",
    "<form><div class='page with-sidebar'><div class=topMenu>{menu}</div>"
    "<div class=post><h1>{title}"
    "</h1><div class=text>{body}<div class=ad-slot>{ad}</div></div></div></div></form>",
    "<div class=q>{menu}</div><div class=w><p>{notice}</div><div class=e><h1>{title}</h1>{body}"
    "<div class=r>Tell your friends</div><div class=t>{menu}</div></div>"
    "<div class=y>{comments}</div>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td><font>{notice}</font></table>",
    "<div><div>{menu}</div><div><h1>{title}</h1>{body}</div>"
    "<div>{comments}</div><div>{notice}</div>",
]

# Layouts with misleading names or less common ways of marking content and boilerplate.
EDGE_CASE_LAYOUTS = [
    "<article class='post has-comments tag-social'><h1>{title}</h1>{body}</article>"
    "<div class=comments>{comments}</div><footer>{notice}</footer>",
    "<nav>{menu}</nav><div class=content--with-sidebar><h2>{title}</h2>{body}</div>",
    "<form><div class=menu>{menu}</div><div><h2>{title}</h2>{body}</div><footer>{notice}</form>",
    "<div role=main><h1>{title}</h1>{body}</div><div class=z><p>{ad} {ad} {ad} {ad} {ad} {ad} {ad}"
    " {ad} {ad} {ad} {ad} {ad} {ad} {ad} {ad}</div>",
    "<div id=topnav>{menu}</div><div><h1>{title}</h1>{body}<div class=adbox>{ad}</div>"
    "<ins class=adsbygoogle>{ad}</ins><div class=commentlist><p>{ad}</div></div>",
    "<nav>{menu}</nav><article><header><h2><a href=/>{title}</a></h2></header>{body}</article>",
    "<div class=ad data-to=/x/>{ad}</div><div class=menu /><div><h1>{title}</h1>{body}</div>",
    "<h1>{title}</h1><p class=q>{notice}</p><div class=e>{body}</div><table><tr><td>{menu}</table>",
]


def make_page(rng, layout, n_blocks):
    block_templates = ["<p>{}</p>"] * 5 + [
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<pre>{}</pre>",
    ]
    title = generate_text(rng, 4)
    blocks = [generate_text(rng, rng.randint(3, 60)) for _ in range(n_blocks)]
    comment_template = "<div class=c><h4>{}</h4><p>{}</p></div>"
    page = layout.format(
        title=title,
        body="".join(rng.choice(block_templates).format(block) for block in blocks),
        menu="<ul>"
        + "".join(f"<li><a href=/>{generate_text(rng, 3)}</a>" for _ in range(9))
        + "</ul>",
        comments="".join(
            comment_template.format(generate_text(rng, 1), generate_text(rng, 40))
            for _ in range(rng.randrange(9))
        ),
        notice="This site keeps a record of every visit. " * 40,
        ad=generate_text(rng, 20),
    )
    return page, " ".join([title, *blocks])


def build_wrapper(*pages):
    wrapper = parse_page(pages[0])
    for page in pages[1:]:
        generalize_wrapper(wrapper, parse_page(page))
    return Term.loads(wrapper.dumps())


def extract_text_with_wrapper(page, wrapper):
    apply_wrapper(term := parse_page(page), wrapper)
    return extract_main_text(term)


def test_generalizes_mismatches_to_slots_and_optional_and_repeated_groups():
    wrapper = build_wrapper(
        "<h1>A</h1><dl><dt>a<dd>1</dl><p>x</p>",
        "<h1>B</h1><h2>new</h2><dl><dt>b<dd>2<dt>c<dd>3<dt>d<dd>4</dl><p>y<p>z",
    )
    assert str(wrapper) == (
        "<h1>#text</> (<h2>#text</>)? <dl>(<dt>#text</> <dd>#text</>)+</> (<p>#text</>)+"
    )


@pytest.mark.parametrize(
    "layout", LAYOUTS + EDGE_CASE_LAYOUTS, ids=range(len(LAYOUTS + EDGE_CASE_LAYOUTS))
)
def test_extracts_article_from_every_page_of_host(layout):
    rng = random.Random(1)
    pages = dict(make_page(rng, layout, 1 + n % 12) for n in range(40))
    wrapper = build_wrapper(*list(pages)[:25])
    assert [extract_text_with_wrapper(page, wrapper) for page in pages] == list(
        pages.values()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        (
            "<p>caf&eacute;&nbsp; &amp;lt; <B>bo</B>ld<br>x\n y&#33;",
            "café &lt; bold x y!",
        ),
        ("<script>a='</p>'</script><!-- <p>no --><p title='a>b'>yes<style>p{}", "yes"),
        ("<p>one <span hidden>no</span> two</div></p><p>cut <a href='", "one two cut"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>word" * 30_000, " ".join(["word"] * 30_000)),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(8),
)
def test_extracts_same_text_with_no_wrapper_or_wrapper_from_duplicates(page, text):
    assert (
        extract_main_text(parse_page(page))
        == extract_text_with_wrapper(page, build_wrapper(*[page] * 4))
        == text
    )


def test_keeps_headings_and_styled_text_and_removes_inline_ads():
    page = (
        "<article><h1>Title</h1><p>one <span class='inline-ad'>buy <b>now</b></span> two</p>"
        "<h2 class=section-header>Part</h2><p>th<span class=comment>re</span>e</p></article>"
    )
    assert extract_main_text(parse_page(page)) == "Title one two Part three"


def test_keeps_sections_and_removes_teasers():
    section = "<div class=part><h2>{}</h2><p>{}</p></div>"
    teaser = "<div class=more><h2><a href=/>Other</a></h2><p>read this too</p></div>"
    page = (
        "<article><h1>Title</h1><p>a rather long introduction</p>"
        f"{section.format('A', 'one')}{section.format('B', 'two')}{teaser * 2}</article>"
    )
    assert (
        extract_main_text(parse_page(page))
        == "Title a rather long introduction A one B two"
    )


def test_keeps_lead_paragraph_and_table_adjacent_to_body():
    page = (
        "<main><h1>Title</h1><p class=lead>the lead</p><div class=body><p>the rather long body</p>"
        "</div><table><tr><td>a<td>b</table><div>elsewhere</div></main>"
    )
    assert (
        extract_main_text(parse_page(page)) == "Title the lead the rather long body a b"
    )


def test_boilerplate_only_page_returns_empty_text():
    page = "<nav><a href=/>Home</a></nav><div class=comments><h2>Comments</h2><p>first</div>"
    assert (
        extract_main_text(parse_page(page))
        == extract_main_text(parse_page("<form><p>Sign in</form>"))
        == ""
    )


MARKUP_TOKENS = "<p> </p> <div> </div> <li> <h1> <dt> <dd> x y".split()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP_TOKENS)), min_size=1))
def test_wrapper_matching_preserves_all_text(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    for page in pages:
        apply_wrapper(term := parse_page(page), build_wrapper(*pages))
        blocks = sorted(block for slot in term.walk() for block in slot.blocks)
        assert "".join(block.text for block in blocks) == re.sub("<.*?>", "", page)
        assert set(extract_main_text(term)) <= set("xy ")


def test_wrapper_size_is_bounded_when_all_layouts_differ():
    rng = random.Random(2)
    pages = [
        f"<div class={generate_text(rng, 3).replace(' ', '')}><p>text {n}</div>"
        for n in range(260)
    ]
    (batch,) = html_extraction._merge_samples(
        ("host", parse_page(page)) for page in pages
    )
    wrapper = Term.loads(batch["wrapper"][0].as_py())
    assert len(list(wrapper.walk())) <= html_extraction.MAX_TERMS
    assert [extract_text_with_wrapper(page, wrapper) for page in pages] == [
        f"text {n}" for n in range(260)
    ]


def test_infers_wrappers_per_host_and_extracts_text_for_every_row(table):
    rng = random.Random(3)
    rows = [
        (n, f"http://Host{n % 5}/{n}", *make_page(rng, LAYOUTS[n % 5], 1 + n % 9))
        for n in range(90)
    ]
    rows += [
        rows[0],
        (None, None, "<p>no host", "no host"),
        (91, "http://host1/", None, ""),
    ]
    pages_df = table(f"{PAGES_SCHEMA}, wrapper string", rows).repartition(6)
    wrappers_df = infer_wrappers(pages_df)
    page_counts = {
        host: Term.loads(wrapper).pages for host, wrapper in wrappers_df.collect()
    }
    assert page_counts == {
        "host0": 19,
        "host1": 18,
        "host2": 18,
        "host3": 18,
        "host4": 18,
    }
    assert collect_sorted_rows(
        extract_page_texts(pages_df, wrappers_df)
    ) == collect_sorted_rows(pages_df.drop("html"))


def count_mismatched_pages(table, pages_by_host, tasks=3):
    """Count extraction mismatches per host, given each host's (HTML, expected text) pairs."""
    cases = [(host, *page) for host, pages in pages_by_host.items() for page in pages]
    pages_df = table(
        PAGES_SCHEMA,
        [(n, f"http://{row[0]}/{n}", row[1]) for n, row in enumerate(cases)],
    )
    pages_df = pages_df.repartition(tasks).sortWithinPartitions("page_id")
    results = extract_page_texts(pages_df, infer_wrappers(pages_df)).collect()
    assert len(results) == len(cases)
    return dict(Counter(cases[n][0] for n, _, text in results if text != cases[n][2]))


def test_duplicates_of_long_article_keep_title_and_full_body(table):
    rng = random.Random(4)
    title = generate_text(rng, 4)
    blocks = [generate_text(rng, 30) for _ in range(30)]

    def make_duplicates(count, layout, block_template="<p>{}</p>"):
        body = "".join(map(block_template.format, blocks))
        pages = [
            layout.format(title, body, n=n, ad=generate_text(rng, 90))
            for n in range(count)
        ]
        return [(page, " ".join([title, *blocks])) for page in pages]

    pages_by_host = {
        "mirror": make_duplicates(25, "<article><h1>{}</h1>{}</article>"),
        "styled": make_duplicates(
            3, "<article><h1>{}</h1>{}</article>", "<p class=text>{}</p>"
        ),
        "title-apart": make_duplicates(
            25, "<div><h1>{}</h1></div><div class=e>{}</div><div>visit {n}"
        ),
        "new-adverts": make_duplicates(
            25, "<div class=e><h1>{}</h1>{}</div><div class=z>{ad}</div>"
        ),
    }
    assert count_mismatched_pages(table, pages_by_host) == {}


def test_duplicates_count_once_in_template_inference(table):
    rng = random.Random(5)
    articles = [(generate_text(rng, 4), generate_text(rng, 80)) for _ in range(9)]
    layout = (
        "<div class=e><h1>{}</h1><p>{}</p><p>read {n} times</p>{extra}"
        "<div class=r>Tell your friends</div></div><div class=z>visit {n}</div>"
    )

    def make_host_pages(extra_html):
        cases = [(article, "", "") for article in articles[1:]] + [
            (articles[0], extra_html, " a b")
        ] * 3
        return [
            (
                layout.format(*article, n=n, extra=markup),
                f"{' '.join(article)} read {n} times{text}",
            )
            for n, (article, markup, text) in enumerate(cases)
        ]

    pages_by_host = {
        "list": make_host_pages("<ul><li>a<li>b</ul>"),
        "table": make_host_pages("<table><tr><td>a<td>b</table>"),
    }
    assert count_mismatched_pages(table, pages_by_host) == {}


def test_removes_template_text_at_any_position_across_distinct_articles(table):
    rng = random.Random(6)
    pages_by_host = {
        f"layout{i}": [make_page(rng, layout, 1 + n % 12) for n in range(40)]
        for i, layout in enumerate(LAYOUTS + EDGE_CASE_LAYOUTS)
    }
    site_name_layout = "<div><h1>Site</h1></div><div class=w><p>{notice}</div><div class=e><p>{title}{body}"
    pages_by_host["site-name"] = [
        make_page(rng, site_name_layout, 2) for _ in range(25)
    ]
    pages_by_host["short"] = [make_page(rng, LAYOUTS[2], 3) for _ in range(25)]
    pages_by_host["middle"] = [
        (
            "<p>" + "<p>".join([*blocks[:6], "Read on below", *blocks[6:]]),
            " ".join(blocks),
        )
        for blocks in ([generate_text(rng, 20) for _ in range(12)] for _ in range(25))
    ]
    assert count_mismatched_pages(table, pages_by_host) == {}


def make_class_name(number):
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


@pytest.mark.parametrize(("layouts", "uses"), [(300, 2), (210, 13), (1500, 1)])
def test_infers_template_seen_after_many_other_layouts(table, layouts, uses):
    rng = random.Random(7)
    early_pages = [
        (f"<div class={make_class_name(n // uses)}><p>text {n}</div>", f"text {n}")
        for n in range(layouts * uses)
    ]
    late_pages = [make_page(rng, LAYOUTS[2], 3) for _ in range(12)]
    assert (
        count_mismatched_pages(table, {"host": early_pages + late_pages}, tasks=1) == {}
    )


def test_infers_all_host_templates_regardless_of_page_order(table):
    rng = random.Random(8)
    layouts = [f"<div class={make_class_name(n)}>{LAYOUTS[2]}" for n in range(100)]
    pages = [make_page(rng, layout, 8) for layout in layouts * 5]
    rng.shuffle(pages)
    assert count_mismatched_pages(table, {"host": pages}) == {}


def test_keeps_paragraphs_with_unique_classes_in_shared_container(table):
    rng = random.Random(9)
    layout = "<div class=e><p class={}>{}</div><div class=z>visit {}</div>"
    texts = [generate_text(rng, 30) for _ in range(400)]
    pages = [
        (layout.format(make_class_name(max(n, 1)), text, n), text)
        for n, text in enumerate(texts)
    ]
    assert count_mismatched_pages(table, {"host": pages}) == {}


def test_salts_skewed_host_when_wrappers_are_not_broadcast(spark, table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rows = [(n, f"http://large/{n}", f"text {n}") for n in range(400)]
    pages_df = table(PAGES_SCHEMA, rows).repartition(8)
    with settings_of(spark, NO_BROADCAST | NO_COALESCING):
        texts_df = extract_page_texts(pages_df, infer_wrappers(pages_df))
        assert largest_task_share(texts_df) <= 0.5
        assert collect_sorted_rows(texts_df) == rows


def test_empty_input_returns_no_rows(table):
    assert (
        extract_page_texts(
            table(PAGES_SCHEMA, []), infer_wrappers(table(PAGES_SCHEMA, []))
        ).collect()
        == []
    )


def test_job_extracts_article_from_every_page(spark, medium_dir):
    results = collect_by_id(jobs.page_texts(spark, medium_dir))
    for page in read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        assert results[page.page_id] == (page.page_id, page.url, text, len(text))
