"""Made-up web pages with known main text, for fitting the block labeller.

Every page mixes one way of marking up an article with several kinds of
surroundings.  The words are made up too, so the labeller has to rely on the
structure of a page and on words that are typical of surroundings.
"""

from __future__ import annotations

from random import Random

# Starts the text of every block that belongs to the article (a private-use character).
MAIN = "\ue000"

ARTICLES = ["<article>{}</article>", "<main>{}</main>", "<main><article class='post'>{}</article></main>",
            "<div class='article-body'>{}</div>", "<div id='content'>{}</div>", "<div class='entry-content'>{}</div>",
            "<section class='story'>{}</section>", "<div class='post-text'><div>{}</div></div>",
            "<table><tr><td class='text'>{}</td></tr></table>", "<div>{}</div>", "<div class='{w}'>{}</div>"]
MENUS = ["nav", "menu", "navbar", "breadcrumb", "tabs", "toc", "links", "pagination", "languages"]
HEADERS = ["header", "masthead", "site-header", "topbar", "branding", "logo"]
FOOTERS = ["footer", "site-footer", "bottom", "copyright", "colophon", "legal"]
SIDES = ["sidebar", "aside", "related", "widget", "recommended", "more-stories", "popular", "tags", "share", "social"]
NOTICES = ["notice", "cookie-banner", "alert", "consent", "popup", "modal", "warning", "message", "gdpr", "paywall"]
ADVERTS = ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot", "sponsor"]
COMMENTS = ["comments", "comment", "comment-list", "replies", "discussion", "responses", "disqus", "reader-comments"]
FORMS = ["newsletter", "search", "subscribe", "login", "signup", "contact"]
TYPICAL = {
    "footer": ["&copy; 2024 {}", "All rights reserved. {}", "Privacy policy &middot; Terms &middot; {}"],
    "notice": ["We use cookies. {}", "This site uses cookies to improve {}", "Please enable JavaScript. {}"],
    "ad": ["Advertisement", "Sponsored: {}", "{}", "Buy now! {}"],
    "comment": ["{} says:", "Reply", "{}", "Posted by {}"],
    "form": ["Subscribe to our newsletter", "Search", "Your e-mail", "{}"]}


class _Page:
    def __init__(self, draw: Random):
        self.draw = draw
        self.syllables = ["".join(draw.choices("abcdefghilmnoprstuvzéäñ", k=draw.randint(1, 4))) for _ in range(40)]

    def text(self, least: int, most: int) -> str:
        draw = self.draw
        size = min(int(least * (most / least) ** draw.random()) + 1, most)
        words = ["".join(draw.choices(self.syllables, k=draw.randint(1, 3))) for _ in range(size)]
        words[0] = words[0].capitalize()
        return " ".join(words) + draw.choice([".", ".", "", "!"])

    def named(self, names: list[str], tags: list[str], inner: str) -> str:
        tag, name = self.draw.choice(tags), self.draw.choice(names)
        if tag in ("nav", "header", "footer", "aside", "form") and self.draw.random() < 0.5:
            return f"<{tag}>{inner}</{tag}>"
        return f"<{tag} {self.draw.choice(['class', 'id'])}='{name}'>{inner}</{tag}>"

    def links(self, n: int) -> str:
        items = [f"<a href='/{k}'>{self.text(1, 6)}</a>" for k in range(n)]
        return self.draw.choice([
            "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", " | ".join(items),
            "".join(f"<div>{x}</div>" for x in items)])

    def typical(self, kind: str) -> str:
        return self.draw.choice(TYPICAL[kind]).format(self.text(1, 20))

    def around(self) -> str:
        """A piece of a page that is no main text."""
        draw, div = self.draw, ["div", "section"]
        paragraphs = "".join(f"<p>{self.text(2, 60)}</p>" for _ in range(draw.randint(1, 4)))
        return draw.choice([
            lambda: self.named(MENUS, ["nav", "nav", "div", "ul"], self.links(draw.randint(2, 8))),
            lambda: self.named(SIDES, ["aside", *div], f"<h3>{self.text(1, 5)}</h3>" + draw.choice(
                [self.links(draw.randint(2, 6)), paragraphs])),
            lambda: self.named(NOTICES, div, draw.choice([self.typical("notice"), paragraphs])),
            lambda: self.named(ADVERTS, ["div", "div", "aside", "p"], draw.choice(
                [self.typical("ad"), self.text(2, 30), f"<a href='/x'>{self.text(2, 12)}</a>"])),
            lambda: self.named(FORMS, ["form"], f"<label>{self.typical('form')}</label><input><button>"
                               f"{self.text(1, 3)}</button><p>{self.text(2, 15)}</p>"),
        ])()

    def comments(self) -> str:
        one = [f"<{t} class='comment'><p>{self.typical('comment')}</p><p>{self.text(2, 90)}</p></{t}>"
               for t in self.draw.choices(["div", "li", "article"], k=self.draw.randint(1, 6))]
        return self.named(COMMENTS, ["section", "div", "ol"], f"<h3>{self.text(1, 3)}</h3>" + "".join(one))

    def article(self) -> str:
        draw, parts = self.draw, []
        if draw.random() < 0.8:
            title = f"<h1>{MAIN}{self.text(1, 14)}</h1>"
            parts.append(draw.choice([title, title, f"<header>{title}</header>"]))
        for _ in range(int(16 ** draw.random())):
            text = MAIN + self.text(1, 150)
            parts.append(draw.choices(
                [f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{MAIN}{self.text(1, 8)}</h2>",
                 f"<ul><li>{text}</li><li>{MAIN}{self.text(1, 20)}</li></ul>", f"<blockquote>{text}</blockquote>",
                 f"<pre>{text}</pre>", f"<div>{text}</div>", f"<p>{text} <a href='/y'>{self.text(1, 4)}</a></p>"],
                [12, 3, 3, 2, 1, 1, 1, 1, 2])[0])
            if draw.random() < 0.06:
                parts.append(self.around())
        return draw.choice(ARTICLES).replace("{w}", self.text(1, 1).strip(".!")).replace("{}", "".join(parts))

    def html(self) -> str:
        draw = self.draw
        before = [self.around() for _ in range(draw.randint(0, 3))]
        after = [self.around() for _ in range(draw.randint(0, 3))]
        if draw.random() < 0.6:
            before.insert(0, self.named(HEADERS, ["header", "div"], draw.choice(
                [self.text(1, 6), f"<h1>{self.text(1, 5)}</h1><p>{self.text(2, 12)}</p>", self.links(4)])))
        if draw.random() < 0.4:
            after.insert(0, self.comments())
        if draw.random() < 0.8:
            after.append(self.named(FOOTERS, ["footer", "footer", "div"], draw.choice(
                [self.typical("footer"), self.text(2, 30), self.links(4)])))
        middle = "".join(before) + self.article() + "".join(after)
        return f"<html><body>{draw.choice(['{}', '<div id=page>{}</div>']).format(middle)}</body></html>"


def sample_pages(n: int, seed: int = 1) -> list[str]:
    """``n`` made-up pages in which :data:`MAIN` starts every block of the article."""
    return [_Page(Random(f"{seed}-{k}")).html() for k in range(n)]
