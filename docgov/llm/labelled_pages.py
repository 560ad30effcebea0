"""Labelled pages to learn page layout from, made by rule.

Pages combine the usual markup of menus, headers, side columns, notices, adverts, forms,
reader comments and articles with nonsense words, so that only layout can be learned. The
attribute ``data-main`` marks elements whose text is (1) or is not (0) the page's main text;
the innermost mark counts. Pages labelled by hand in the same way can take their place.
"""

from __future__ import annotations

import random

ARTICLES = ["article", "main", "article class='post'", "div class='content'", "div id='content'", "div class='post'",
            "div id='main'", "div class='entry-content'", "div class='article-body'", "section class='story'",
            "div class='text'", "div role='main'", "section", "td", "div class='page-content'", "article", "article", "main",
            "article id='article'", "article class='story-body'", "div class='article'"]
WRAPPERS = ["div", "div class='container'", "div class='wrapper'", "div class='row'", "div class='layout'", "div id='page'",
            "div class='col'", "section", "div class='site'", "div class='grid'"]
MENUS = ["nav", "nav class='menu'", "div class='menu'", "div id='navigation'", "div class='navbar'", "div role='navigation'",
         "div class='breadcrumbs'", "div class='nav-links'", "div class='tabs'", "div class='pagination'", "div"]
HEADERS = ["header", "div id='header'", "div class='masthead'", "div class='site-header'", "div class='topbar'",
           "div role='banner'", "div class='logo'"]
FOOTERS = ["footer", "div id='footer'", "div class='site-footer'", "div class='copyright'", "div role='contentinfo'",
           "div class='legal'", "div class='bottom'"]
SIDES = ["aside", "div class='sidebar'", "div id='sidebar'", "section class='related'", "div class='widget'",
         "div class='recommended'", "div role='complementary'", "div class='most-read'", "div class='share social'",
         "aside class='trending'", "div class='tags'", "div class='author-bio'"]
NOTICES = ["div class='cookie-notice'", "div class='notice'", "div class='alert'", "div id='gdpr'", "div class='popup'",
           "div class='consent-banner'", "div class='newsletter'", "div class='subscribe'", "div role='dialog'",
           "div class='modal'", "div class='paywall'", "div class='disclaimer'", "section class='notice'", "div role='alert'"]
ADVERTS = ["div class='ad'", "div class='ads'", "div class='advert'", "div class='sponsored'", "div class='promo'",
           "aside class='ad'", "div id='ad-top'", "div class='advertisement'", "section class='sponsor'", "div class='banner-ad'"]
FORMS = ["form", "form class='search'", "form id='login'", "div class='search-box'", "form class='contact'", "fieldset"]
COMMENTS = ["div class='comments'", "section id='comments'", "section class='comments'", "div class='comment-list'",
            "ol class='commentlist'", "div class='reader-comments'", "div id='disqus_thread'", "div class='replies'",
            "div class='discussion'", "div class='responses'", "article class='comment'"]


BYLINES = ["p", "p", "div", "p class='byline'", "div class='byline'", "div class='post-meta'", "p class='meta'", "div class='entry-meta'",
           "p class='date'", "div class='published'"]
CREDITS = ["By {}", "by {}", "Posted on {}", "Posted by {}", "Published {}", "Updated {}", "Written by {}", "Last updated on {}"]
LABELS = ["Tagged: {}", "Tags: {}", "Tagged {}", "Filed under: {}", "Categories: {}", "Posted in {}", "Share: {}", "Share this: {}"]


class PageMaker:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def words(self, low: int, high: int, stop: str = "") -> str:
        count = self.pick.randint(low, high)
        words = ["".join(self.pick.choices("aeioubdfklmnprst", k=self.pick.randint(2, 9))) for _ in range(count)]
        if stop:
            for i in range(self.pick.randint(5, 14), count - 1, 11):
                words[i] += self.pick.choice(".,,")
        return " ".join(words).capitalize() + stop

    def unknown(self) -> str:
        """A container that says nothing: a plain one, or one with a made-up name."""
        tag = self.pick.choice(["div", "div", "div", "section"])
        return tag if self.pick.random() < 0.4 else f"{tag} class='{self.words(1, 2).lower()}'"

    def wrap(self, choices: list[str], body: str, main: int | None = None, unknown: float = 0.0) -> str:
        opening = self.unknown() if self.pick.random() < unknown else self.pick.choice(choices)
        mark = "" if main is None else f" data-main='{main}'"
        return f"<{opening}{mark}>{body}</{opening.split()[0]}>"

    def links(self) -> str:
        form = self.pick.choice(["<ul>{}</ul>", "{}", "<p>{}</p>"])
        item = "<li><a href='#'>{}</a></li>" if "ul" in form else "<a href='#'>{}</a> "
        return form.format("".join(item.format(self.words(1, 4)) for _ in range(self.pick.randint(2, 8))))

    def prose(self, low: int, high: int) -> str:
        """Sentences as paragraphs, or bare in their element."""
        count = self.pick.randint(low, high)
        if count == 1 and self.pick.random() < 0.6:
            return self.words(3, 25, ".")
        return "".join(f"<p>{self.words(3, 40, '.')}</p>" for _ in range(count))

    def article(self) -> str:
        parts = [f"<h1>{self.words(1, 10, self.pick.choice(['', '', '.']))}</h1>"] if self.pick.random() < 0.85 else []
        if self.pick.random() < 0.25:
            parts.append(self.wrap(BYLINES, self.pick.choice(CREDITS).format(self.words(1, 6)), 0))
        as_div = self.pick.random() < 0.25  # paragraphs marked up as plain divs
        for _ in range(self.pick.randint(1, 12)):
            kind = self.pick.random()
            text = self.words(*self.pick.choice([(1, 3), (4, 20), (20, 130), (20, 130)]), self.pick.choice("...!?") * (kind < 0.95))
            if kind < 0.72:
                parts.append(self.pick.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>",
                                               f"<p>{self.words(3, 9)} <a href='#'>{self.words(1, 3)}</a> {text}</p>"]))
            elif kind < 0.8:
                parts.append(f"<{(h := self.pick.choice(['h2', 'h3']))}>{self.words(1, 7)}</{h}>")
            elif kind < 0.86:
                parts.append(f"<ul>{''.join(f'<li>{self.words(2, 18)}</li>' for _ in range(self.pick.randint(2, 6)))}</ul>")
            elif kind < 0.9:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.93:
                parts.append(f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 6)}</td></tr></table>")
            elif kind < 0.95:
                parts.append(f"<pre>{text}</pre>")
            else:
                parts.append(self.boilerplate(inside=True))
        if self.pick.random() < 0.2:
            links = ", ".join(f"<a href='#'>{self.words(1, 2)}</a>" for _ in range(self.pick.randint(1, 5)))
            parts.append(self.wrap(BYLINES, self.pick.choice(LABELS).format(links), 0))
        if self.pick.random() < 0.15:
            parts.append(self.wrap(COMMENTS, self.prose(1, 5), 0))
        body = "".join(parts)
        if as_div:
            body = body.replace("<p>", "<div>").replace("</p>", "</div>")
        if self.pick.random() < 0.2:
            body = self.wrap(WRAPPERS, body, unknown=0.5)
        place = self.pick.random()
        if place < 0.15:
            return body  # straight in the page
        if place < 0.2:
            column = f"<td data-main='0'>{self.links()}</td>"
            return f"<table><tr>{column}<td data-main='1'>{body}</td>{self.pick.choice(['', column])}</tr></table>"
        return self.wrap(ARTICLES, body, 1, unknown=0.6)

    def boilerplate(self, inside: bool = False) -> str:
        kind = self.pick.randrange(2 if inside else 0, 6)
        if kind == 0:
            return self.wrap(MENUS, self.links(), 0, unknown=0.25)
        if kind == 1:
            return self.wrap(FORMS, f"<label>{self.words(1, 3)}</label><input><p>{self.words(2, 14, '.')}</p>"
                                    f"<button>{self.words(1, 2)}</button>", 0)
        if kind == 2:
            return self.wrap(ADVERTS, self.prose(1, 2), 0)
        if kind == 3:
            return self.wrap(NOTICES, self.prose(1, 2) + self.pick.choice(["", f"<button>{self.words(1, 2)}</button>"]), 0)
        return self.wrap(SIDES, f"<h3>{self.words(1, 4)}</h3>" * (kind == 4) + self.pick.choice([self.links(), self.prose(1, 3)]), 0)

    def page(self) -> str:
        chance = self.pick.random
        parts = [self.boilerplate() for _ in range(self.pick.randint(0, 3))]
        if chance() < 0.6:
            parts.insert(0, self.wrap(HEADERS, self.pick.choice([self.links(), f"<h1>{self.words(1, 4)}</h1>", self.prose(1, 1)]), 0))
        if chance() < 0.7:
            parts.append(self.wrap(MENUS, self.links(), 0, unknown=0.25))
        if chance() < 0.5:
            self.pick.shuffle(parts)
        parts.append(self.article())
        if chance() < 0.5:  # neutral elements around several parts
            first = self.pick.randrange(len(parts))
            parts[first:] = [self.wrap(WRAPPERS, "".join(parts[first:]))]
        parts += [self.boilerplate() for _ in range(self.pick.randint(0, 3))]
        if chance() < 0.4:
            parts.append(self.wrap(COMMENTS, "".join(f"<div class='comment'><p>{self.words(3, 50, '.')}</p></div>"
                                                     for _ in range(self.pick.randint(1, 6))), 0))
        if chance() < 0.8:
            parts.append(self.wrap(FOOTERS, self.pick.choice(
                ["&copy; " + self.words(2, 20, "."), self.links(), f"<p>{self.words(2, 12, '.')}</p>"]), 0))
        body = "".join(parts)
        body = self.wrap(WRAPPERS, body) if chance() < 0.3 else body
        return f"<html><body data-main='1'>{body}</body></html>"  # all else has its own mark


def labelled_pages(count: int = 900, seed: int = 1) -> list[str]:
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
