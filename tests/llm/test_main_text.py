"""Main text of web pages that are made up for the tests."""

import time

import pytest

from paddock.llm.main_text import add_main_text, main_text

STORY = [
    "Harbour reopens after storm",
    "The harbour opened its gates again on Tuesday, two weeks after the storm had torn away most of the northern pier.",
    "Short.",
    "Crews worked day and night to clear the channel, and the first ferry left at noon with forty people on board.",
    "Repairs of the pier itself will take until spring, the harbour master said, and small boats have to wait.",
]
WANTED = "\n".join(STORY)
HEAD = "<!DOCTYPE html><html><head><title>Harbour</title><style>p{}</style><script>var a='<p>no</p>';</script></head>"
BODY = "".join(f"<p>{text}</p>" for text in STORY[1:])
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Topic number {i}</a></li>' for i in range(12)) + "</ul>"
LONG_ADVERT = "Buy the finest raincoats in town, now at half the price for all readers of this page. " * 20

PAGES = {
    "article element": f"{HEAD}<body><nav>{MENU}</nav><article><h1>{STORY[0]}</h1>{BODY}</article><footer>(c)</footer></body>",
    "only divisions with names": f"""{HEAD}<body class="has-sidebar"><div id="top-menu">{MENU}</div><div class="page">
        <div class="post-header"><h1>{STORY[0]}</h1></div><div class="text">{BODY}</div>
        <div class="cookie-notice">{LONG_ADVERT}</div><div id="comments"><p>{LONG_ADVERT}</p></div></div>
        <div class="sideBar">{LONG_ADVERT}</div></body>""",
    "no names at all": f"{HEAD}<body><div>{MENU}</div><div><h1>{STORY[0]}</h1><div>{BODY}</div></div><div>Imprint</div></body>",
    "comments as articles": f"""<main><article><header><h1>{STORY[0]}</h1></header>{BODY}<aside>{LONG_ADVERT}</aside>
        <form><p>{LONG_ADVERT}</p></form></article><section><article class="comment"><p>{LONG_ADVERT}</p></article></section></main>""",
    "open tags and a cut end": f"<body><nav>{MENU}</nav><article><h1>{STORY[0]}</h1>"
    + "".join(f"<p><b>{text}<br>" for text in STORY[1:]) + "</article><footer>(c) <a href='",
    "phrases that overlap blocks": f"<article><h1>{STORY[0]}</h1><i><p>{STORY[1]}</p><p>Sh</i>ort.</p><div>{STORY[3]}</div>{STORY[4]}</article>",
}


@pytest.mark.parametrize("kind", PAGES)
def test_article_is_found_whole_and_alone(kind):
    assert main_text(PAGES[kind]) == WANTED


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (" \n ", ""),
        ("just text", "just text"),
        ("<p>1 < 2 &amp;&#38; 3 &gt; 2 &copy &unknown;</p>", "1 < 2 && 3 > 2 © &unknown;"),
        ("<p>a\n\t b&nbsp; c<br>d</p><p></p><p>e</p>", "a b c d\ne"),
        ("<p>a<!-- b -->c<!-->d<![if x]>e<?php f ?>g</ >h</p>", "acdegh"),
        ("<p title='>' class=x>a</p><script>b", "a"),
        ("<p>a<", "a<"),
        ("<p>a</p></p></div></b><p>b</p>", "a\nb"),
        ("<nav>only a menu</nav>", ""),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ],
)
def test_small_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<div>", "<b><p>", "<a<", "<script", "</b>", "<!--", "&", "<p a=\"", "<li>x", "<h1>x"])
def test_time_grows_with_the_page_however_broken_it_is(part):
    start = time.process_time()
    main_text(part * 50_000)
    assert time.process_time() - start < 20


def test_pages_keep_their_rows_and_columns(spark):
    schema = "page_id bigint, html string, text int, _text string"
    rows = [(1, PAGES["article element"], 5, "x"), (1, PAGES["article element"], 5, "x"), (None, None, None, None)]
    found = add_main_text(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "_text", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "x", WANTED)] * 2 + [(None, None, "")], key=str)
    assert add_main_text(spark.createDataFrame([], schema)).isEmpty()
