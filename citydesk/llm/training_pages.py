"""Made-up web pages with known main text, for training the main-text model.

Layouts, tag names, class names and the amount of text vary at random. Every
run of main text contains the mark ``MAIN``; everything else is boilerplate.
The words are invented and carry no meaning.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN = "\ue000"


class PageWriter:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.pick, self.chance = self.rng.choice, lambda p: self.rng.random() < p

    def words(self, low: int, high: int) -> str:
        words = ["".join(self.pick("abdeilmnorstu") for _ in range(self.rng.randint(2, 9))) for _ in range(self.rng.randint(low, high))]
        for i in range(len(words)):
            if self.chance(0.08):
                words[i] += self.pick(".,,")
        return " ".join(words).capitalize() + self.pick([".", ".", ""])

    def links(self, low: int, high: int) -> str:
        tag = self.pick(["ul", "ul", "ol", "div"])
        items = [f'<a href="/x">{self.words(1, 3)}</a>' for _ in range(self.rng.randint(low, high))]
        body = "".join(items) if tag == "div" else "".join(f"<li>{i}</li>" for i in items)
        return f"<{tag}>{body}</{tag}>"

    def boxed(self, tags: str, names: str, body: str) -> str:
        """Body in one of the tags; a plain tag always has one of the class names."""
        tag = self.pick(tags.split())
        name = self.pick(names.split())
        plain = tag in ("div", "section", "ul", "p")
        label = f' {self.pick(["class", "class", "id"])}="{name}"' if plain or self.chance(0.5) else ""
        return f"<{tag}{label}>{body}</{tag}>"

    def advert(self) -> str:
        text = self.pick([self.words(3, 25), f'<a href="http://x">{self.words(2, 12)}</a>', f"<p>{self.words(4, 20)}</p>"])
        return self.boxed("div div aside section", "ad ads advert sponsored promo ad-slot banner-ad", text)

    def notice(self) -> str:
        button = self.pick(["", "<button>Ok</button>", '<a href="#">Ok</a>'])
        return self.boxed("div div section p dialog", "cookie-notice consent notice alert gdpr cookie-banner", self.words(5, 40) + button)

    def form(self) -> str:
        return f'<form action="/s"><p>{self.words(1, 12)}</p><label>{self.words(1, 3)}</label><input name="q"><button>Go</button></form>'

    def comments(self) -> str:
        one = [f"<b>{self.words(1, 2)}</b><p>{self.words(3, 60)}</p>" for _ in range(self.rng.randint(1, 8))]
        item = self.pick(["<div>{}</div>", '<div class="comment">{}</div>', "<article class='comment'>{}</article>", "<li>{}</li>"])
        body = "".join(item.format(c) for c in one)
        title = self.pick(["", f"<h2>{self.words(1, 3)}</h2>", f"<h3>{self.words(1, 3)}</h3>"])
        return self.boxed("div section ul", "comments comment-list discussion replies user-comments", title + body)

    def main_run(self, low: int, high: int) -> str:
        text = MAIN + self.words(low, high)
        if self.chance(0.2):
            text += f' <a href="/y">{self.words(1, 4)}</a> {self.words(1, 9)}'
        if self.chance(0.15):
            text += f" <em>{self.words(1, 4)}</em><br>{self.words(1, 9)}"
        return text

    def article(self) -> str:
        parts = [f"<h1>{self.main_run(2, 14)}</h1>"] if self.chance(0.85) else []
        if parts and self.chance(0.15):
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self.rng.randint(1, 14)):
            kind = self.rng.random()
            if kind < 0.68:
                low, high = self.pick([(1, 4), (5, 60), (20, 150), (100, 700)])
                parts.append(f"<p>{self.main_run(low, high)}" + self.pick(["</p>", "</p>", "</p>", ""]))
            elif kind < 0.76:
                parts.append(f"<p><b>{self.main_run(2, 12)}<br>")
            elif kind < 0.84:
                parts.append(f"<{(h := self.pick(['h2', 'h3']))}>{self.main_run(1, 8)}</{h}>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{self.main_run(2, 25)}</li>" for _ in range(self.rng.randint(2, 6))) + "</ul>")
            elif kind < 0.93:
                parts.append(f"<blockquote>{self.main_run(5, 50)}</blockquote>")
            elif kind < 0.95:
                cells = "".join(f"<td>{self.main_run(1, 5)}</td>" for _ in range(3))
                parts.append(f"<table><tr>{cells}</tr><tr>{cells}</tr></table>")
            else:
                parts.append(self.pick([self.advert, self.form, self.share])())
        return "".join(parts)

    def share(self) -> str:
        return self.boxed("div ul", "share social sharing tags related", self.links(2, 5))

    def page(self) -> str:
        head = f"<head><title>{self.words(2, 9)}</title><style>p{{margin:0}}</style><script>var a='<p>';</script></head>"
        above = [
            self.boxed("nav nav div ul", "menu nav navbar main-menu navigation", self.links(3, 12)),
            self.boxed("header header div", "header site-header masthead top-header", f"<p>{self.words(1, 8)}</p>{self.links(0, 4)}"),
            self.notice(),
            self.advert(),
            self.boxed("div nav", "breadcrumb breadcrumbs", self.links(2, 4)),
            self.form(),
        ]
        below = [
            self.boxed("aside aside div", "sidebar side-bar widget", f"<h3>{self.words(1, 4)}</h3><p>{self.words(3, 50)}</p>{self.links(1, 8)}"),
            self.comments(),
            self.boxed("div section aside", "related recommended related-posts", f"<h3>{self.words(1, 3)}</h3>{self.links(2, 8)}"),
            self.advert(),
            self.notice(),
            self.form(),
        ]
        above = [part for part in above if self.chance(0.45)]
        below = [part for part in below if self.chance(0.4)]
        self.rng.shuffle(above)
        self.rng.shuffle(below)
        if below and self.chance(0.3):
            above.append(below.pop())
        tag, name = self.pick(
            [("article", ""), ("article", ""), ("main", ""), ("div", "content"), ("div", "post-content"), ("div", "article-body"), ("div", "entry"), ("div", ""), ("section", "story")]
        )
        body = self.article()
        if self.chance(0.15):
            body += self.comments()
        core = f"<{tag}{f' class={chr(34)}{name}{chr(34)}' if name else ''}>{body}</{tag}>"
        if self.chance(0.3):
            core = f"<div{self.pick(['', ' id=main', ' class=wrapper'])}>{core}{''.join(below)}</div>"
            below = []
        footer = self.boxed("footer footer footer div", "footer site-footer copyright", self.pick(["&copy; ", ""]) + self.words(2, 30) + self.pick(["", self.links(1, 6)]))
        return f"<!DOCTYPE html><html>{head}<body>{''.join(above)}{core}{''.join(below)}{footer if self.chance(0.85) else ''}</body></html>"


def make_pages(n: int, seed: int = 0) -> Iterator[str]:
    """``n`` pages, the same ones for the same seed."""
    for i in range(n):
        yield PageWriter(seed + i).page()
