"""The whole article, and nothing beside it, from made-up pages of many layouts."""

import time

import pytest

from docgov.llm.main_text import default_model

FIRST = "The river rose overnight, and by morning the lower bridge was closed to traffic."
SECOND = "Council workers spent the day moving pumps, sandbags and a great deal of patience into position."
THIRD = "Nobody was hurt. The water should fall again before the weekend, the forecast says."
TEXT = " ".join((FIRST, SECOND, THIRD))
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/sport'>Sport</a></li></ul>"

LAYOUTS = {
    "text in the body": f"<body><nav>{MENU}</nav><h1>Flood</h1>{BODY}<footer>&copy; 2024 Gazette</footer></body>",
    "bare body": f"<body>{BODY}</body>",
    "wiki": f"<body><div id='mw-navigation'>{MENU}</div><div id='content' class='mw-body'><h1 id='firstHeading'>Flood</h1>"
            f"<div id='bodyContent'><div id='mw-content-text' class='mw-parser-output'>{BODY}</div></div></div>"
            f"<div id='footer'><p>Text is available under a licence.</p></div></body>",
    "hashed names": f"<body><div class='x7Gq2'><div class='kP0az'>{MENU}</div><div class='css-1q2w3e'><h1 class='e1x9'>Flood</h1>"
                    f"{BODY}</div><footer class='zz81'>{MENU}</footer></div></body>",
    "body copy": f"<body><header><a href='/'>Gazette</a></header><div class='body-copy'><h1>Flood</h1>{BODY}</div></body>",
    "news divs": f"<body><div class='nav'>{MENU}</div><div class='wrap'><div class='lead'><h1>Flood</h1></div>"
                 f"<div class='copy'>{BODY}</div></div><div class='related'><h3>More</h3>{MENU}</div></body>",
    "table layout": f"<body><table><tr><td>{MENU}</td><td><h1>Flood</h1>{BODY}</td></tr></table></body>",
    "blog": f"<body><header><h1>My blog</h1></header><div class='post hentry'><h1>Flood</h1>"
            f"<p class='post-meta'>Posted on 3 May 2024 by Ann</p>{BODY}<p class='tags'>Tagged: <a>rain</a>, <a>river</a></p></div>"
            f"<div id='comments'><div class='comment'><p>Thanks for the report, stay safe everyone.</p></div></div></body>",
    "plain byline": f"<body><article><h1>Flood</h1><p>By Ann Smith</p>{BODY}<p>Filed under: <a>Weather</a></p></article></body>",
    "plain divs": f"<body><div>{MENU}</div><div><h1>Flood</h1>{BODY}</div><div>{MENU}</div></body>",
    "main with side column": f"<body><main><div class='grid'><div><h1>Flood</h1>{BODY}</div><aside><h3>Most read</h3>{MENU}"
                             f"</aside></div></main></body>",
    "paragraphs as divs": f"<body><nav>{MENU}</nav><div class='q1'><h1>Flood</h1><div>{FIRST}</div><div>{SECOND}</div>"
                          f"<div>{THIRD}</div></div></body>",
    "unknown elements": f"<body><site-menu>{MENU}</site-menu><news-story><h1>Flood</h1>{BODY}</news-story></body>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_of_layout(layout):
    text = default_model().extract(f"<html><head><title>T</title></head>{LAYOUTS[layout]}</html>")
    assert text.removeprefix("Flood ") == TEXT


@pytest.mark.parametrize("page", [
    "<p " * 350_000, "<p " * 350_000 + ">", "<div>" * 100_000 + "deep" + "</div>" * 100_000, "<div>" * 100_000 + "</ul>" * 100_000,
    "<li><ul>" * 60_000, "<a \"'" * 200_000, "<!" * 300_000])
def test_broken_and_deep_pages_take_seconds(page):
    start = time.monotonic()
    default_model().extract(page)
    assert time.monotonic() - start < 20
