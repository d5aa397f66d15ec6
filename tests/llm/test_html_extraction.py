import html
import re

import pytest

from remitlake.llm import jobs
from remitlake.llm.html_extraction import extract_main_text
from remitlake.llm.html_templates import (
    INVALID_ORDER,
    hash_class_orders,
    assign_text_slots,
)
from remitlake.llm.html_tokens import BLOCK, TEXT, tokenize
from remitlake.session import create_local_df
from tests.llm.corpus import add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_sentence(topic, page, num_words=12):
    return " ".join(f"{topic}{page}x{i}" for i in range(num_words))


def article(page):
    """Return a page's title and paragraphs. Page 0's article is much shorter than the surrounding boilerplate."""
    paragraphs = (
        [make_sentence(f"body{i}p", page, 60) for i in range(1 + page % 4)]
        if page
        else ["Brief."]
    )
    return [make_sentence("title", page, 3), *paragraphs]


def repeated(template, texts):
    return "".join(template.format(text) for text in texts)


def unnamed_layout(page):
    """Render a page without semantic markup, so the article can only be identified by comparing pages."""
    title, *paragraphs = article(page)
    menu = repeated(
        "<li><a href='/'>{}</a>", make_sentence("menu", page, 3 + page % 3).split()
    )
    comments = (make_sentence(f"remark{i}", page, 30) for i in range(page % 7))
    return f"""<div><ul>{menu}</ul></div><div>{make_sentence("advert", page, 30)}</div>
        <div><h1>{title}</h1><h4>Share this story</h4>{repeated("<p>{}", paragraphs)}<p>Thanks for reading!</p>
        <ul>{menu}</ul></div><div>{repeated("<div><p>{}</p></div>", comments)}</div><div>Imprint {page}</div>"""


def semantic_layout(page):
    title, *paragraphs = article(page)
    return f"""<header><h1>The Daily Example</h1></header><main><article class="post post-{page} has-sidebar">
        <header><h1>{title}</h1></header><div class="body">{repeated("<section><p>{}</p></section>", paragraphs)}
        <div class="ad-slot">{make_sentence("advert", page)}</div></div><form><p>{make_sentence("form", page)}</p></form>
        <section id="comments"><article><p>{make_sentence("remark", page, 500)}</p></article></section></article></main>
        <aside>{make_sentence("aside", page, 500)}</aside>"""


def table_layout(page):
    title, *paragraphs = article(page)
    return f"""<TABLE><TR><TD>{make_sentence("side", page)}<TD><H1>{title}</H1>{repeated("<DIV>{}</DIV>", paragraphs)}
        <TR><TD>{make_sentence("legal", page)}</TABLE>"""


def test_extracts_articles_from_host_specific_layouts(spark):
    layouts_by_host = {
        "a": [unnamed_layout],
        "b": [semantic_layout],
        "c": [table_layout],
        "d": [unnamed_layout, table_layout],
    }
    rows = [
        (page, f"https://{host}.example/{page}", layouts[page % len(layouts)](page))
        for host, layouts in layouts_by_host.items()
        for page in range(24)
    ]
    for row in extract_main_text(create_local_df(spark, rows, PAGE_SCHEMA)).collect():
        assert row.blocks == article(row.page_id), row.url


def test_duplicate_articles_and_page_wide_forms_are_not_treated_as_boilerplate(spark):
    def render_page(page_number, article_id):
        title, *paragraphs = article(article_id)
        body = repeated(
            "<blockquote>{}</blockquote>" if article_id == 1 else "<p>{}</p>",
            paragraphs,
        )
        return f"<form><div>{make_sentence('advert', page_number)}</div><article><h1>{title}</h1>{body}</article></form>"

    ids_by_host = {"some": [1] * 5 + list(range(2, 12)), "all": [1] * 6}
    rows = [
        (article_id, f"//{host}/", render_page(i, article_id))
        for host in ids_by_host
        for i, article_id in enumerate(ids_by_host[host])
    ]
    for row in extract_main_text(create_local_df(spark, rows, PAGE_SCHEMA)).collect():
        assert row.blocks == article(row.page_id), row.url


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in jobs.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:] for row in jobs.page_texts(spark, sample_dir).collect()
    } == expected


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<p>a <b>bo</b>ld\n &amp;lt; &#233;&nbsp;x<br>y<p>1 < 2",
            ["a bold &lt; é x y", "1 < 2"],
        ),
        (
            "<title>t</title><script>a='</p><p>b'</script><!-- <p>c --><p title='>'>d</div></p>",
            ["d"],
        ),
        ("<p>kept<script>never closed", ["kept"]),
        ("<p>kept<a href=", ["kept"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "hidden", "open script", "open tag", "deep"],
)
def test_tokenize_extracts_visible_text(markup, texts):
    assert tokenize(markup).texts == texts


def test_equivalence_classes_must_be_ordered_and_nested():
    class_by_role = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20}
    rank_by_class = {10: 9, 20: 1}
    assert (
        INVALID_ORDER
        not in hash_class_orders(
            [1, 4, 5, 4, 5, 2, 3], class_by_role, rank_by_class
        ).values()
    )
    assert (
        hash_class_orders([1, 4, 5, 5, 4, 2, 3], class_by_role, rank_by_class)[20]
        == INVALID_ORDER
    )
    assert (
        hash_class_orders([1, 4, 2, 5, 3], class_by_role, rank_by_class)[20]
        == INVALID_ORDER
    )
    roles = [7, 1, 7, 4, 7, 5, 7, 2, 7, 3]
    token_types = [TEXT if role == 7 else BLOCK for role in roles]
    assert assign_text_slots(roles, token_types, class_by_role) == {
        0: 0,
        2: 1,
        4: 4,
        6: 1,
        8: 2,
    }


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = make_sentence("long", 0, 200_000)
    cases = [
        (1, None, None, []),
        (2, "", "", []),
        (None, "not a url", "plain text", ["plain text"]),
        (3, "http://alone.example/", semantic_layout(3), article(3)),
        (4, None, f"<p>{long_text}", [long_text]),
        (5, "http://menu.example/", "<nav>only a menu</nav>", []),
        *[(6, "http://copies.example/", semantic_layout(6), article(6))] * 6,
    ]
    pages_df = add_conflicting_columns(
        create_local_df(spark, (case[:3] for case in cases), PAGE_SCHEMA)
    )
    actual = sorted(map(tuple, extract_main_text(pages_df).collect()), key=repr)
    assert actual == sorted(
        ((page_id, url, blocks) for page_id, url, _, blocks in cases), key=repr
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
