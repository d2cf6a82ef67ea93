"""Made-up web pages whose main text is known, to fit the classifier of page blocks.

Pages differ in order, length and language-like wording, and in how much their
markup says: some use the elements meant for each part, some only classes or ids,
some neither. A page is a list of parts; each part says whether it is main text.
"""

from __future__ import annotations

import random

_SYLLABLES = "an ber co da el fi ga ho in ju ka lo mi no or pa qu re sa ti un ver wo xi ys zu é ü st th".split()

# For each part that is not main text: the element and the names in use for it.
_PARTS = {
    "top": ("header", "header masthead site-header top-bar banner"),
    "menu": ("nav", "nav menu main-menu navbar navigation"),
    "trail": ("div", "breadcrumb breadcrumbs"),
    "notice": ("div", "cookie-notice consent gdpr-banner alert notification disclaimer notice"),
    "advert": ("div", "ad ads advert sponsored promo ad-slot banner"),
    "side": ("aside", "sidebar widget related popular recommended side-bar rail"),
    "form": ("form", "newsletter subscribe signup login search-form"),
    "share": ("div", "share social sharing-buttons tags"),
    "readers": ("section", "comments comment-list replies discussion responses"),
    "foot": ("footer", "footer site-footer copyright bottom"),
}
_MAIN = ("article", "article content post entry-content story main-content post-body articleBody")


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.out, self.main = rng, [], set()
        self.words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(40, 400))]
        self.says = rng.choices(("element", "name", "both", "nothing"), (4, 4, 3, 4))[0]

    def text(self, least: int, most: int, stops: bool = True) -> str:
        words = [self.rng.choice(self.words) for _ in range(self.rng.randint(least, most))]
        if stops:
            words = [w + self.rng.choice((".", ",", ",", "!", "?")) if self.rng.random() < 0.12 else w for w in words]
        line = " ".join(words).capitalize()
        return line + "." if stops and self.rng.random() < 0.9 else line

    def block(self, tag: str, text: str, main: bool, link: bool = False) -> None:
        """A block of text; its words tell it from others, so `main` can be looked up by text."""
        inner = f'<a href="/{self.rng.randint(1, 99)}">{text}</a>' if link else text
        self.out.append(f"<{tag}>{inner}</{tag}>")
        if main:
            self.main.add(text)

    def open(self, element: str, names: str) -> str:
        element = element if self.says in ("element", "both") else "div"
        name = f' {self.rng.choice(("class", "class", "id"))}="{self.rng.choice(names.split())}"' if self.says in ("name", "both") else ""
        if self.says == "element" and element == "div":
            name = f' class="{self.rng.choice(names.split())}"'
        self.out.append(f"<{element}{name}>")
        return f"</{element}>"

    def part(self, kind: str) -> None:
        rng, end = self.rng, self.open(*_PARTS[kind])
        if kind in ("menu", "trail", "share") or (kind in ("side", "top", "foot") and rng.random() < 0.6):
            for _ in range(rng.randint(2, 12)):
                self.block("li", self.text(1, 4, False), False, link=rng.random() < 0.9)
        if kind == "readers":
            kind, named = rng.choice(("p", "p", "li", "div")), rng.random() < 0.6
            for _ in range(rng.randint(1, 8)):
                if named:
                    self.block("h4", self.text(1, 3, False), False)
                self.block(kind, self.text(1, 80), False)
        elif kind == "form":
            self.block("label", self.text(1, 5, False), False)
            self.block("p", self.text(3, 20), False)
            self.block("button", self.text(1, 2, False), False)
        elif kind in ("notice", "advert", "side", "top", "foot"):
            for _ in range(rng.randint(1, 3)):
                sign = "© " if kind == "foot" and rng.random() < 0.5 else ""
                self.block(rng.choice(("p", "div")), sign + self.text(2, 30), False, link=rng.random() < 0.25)
        self.out.append(end)

    def article(self) -> None:
        rng, end = self.rng, self.open(*_MAIN) if self.rng.random() < 0.9 else ""
        loose = rng.random() < 0.1  # paragraphs by line breaks or plain elements
        kinds, head = ("div", "td", "div") if loose else ("p", "p", "p", "p", "blockquote"), rng.random() < 0.25
        self.out.append("<header>" if head else "")
        if rng.random() < 0.85:
            self.block(rng.choice(("h1", "h1", "h2")), self.text(1, 14, rng.random() < 0.4), True)
        if rng.random() < 0.3:
            self.block(rng.choice(("p", "div")), self.text(1, 6, False), True)
        self.out.append("</header>" if head else "")
        for _ in range(rng.choice((1, 1, 2, 4, 8, 12, 25))):
            kind = rng.random()
            if kind < 0.08:
                self.block(rng.choice(("h2", "h3")), self.text(1, 7, False), True)
            elif kind < 0.18:
                self.out.append("<ul>")
                for _ in range(rng.randint(2, 9)):
                    self.block("li", self.text(1, rng.choice((3, 15)), rng.random() < 0.5), True, link=rng.random() < 0.1)
                self.out.append("</ul>")
            elif kind < 0.22:
                self.part(rng.choice(("advert", "side", "share", "form")))
            else:
                short = rng.random() < 0.2
                self.block(rng.choice(kinds), self.text(1, 6) if short else self.text(8, 120), True)
        if rng.random() < 0.3:
            self.part(rng.choice(("readers", "readers", "form", "foot")))
        self.out.append(end)


def example_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page and the texts of its blocks of main text."""
    page = _Page(rng)
    whole = rng.random() < 0.5
    page.out.append(rng.choice(('<div class="page">', '<div id="wrapper">', "<main>", '<form action="/">')) if whole else "")
    bare = rng.random() < 0.2
    for kind in ("notice", "top", "menu", "trail", "advert", "side"):
        if rng.random() < 0.45 and not bare:
            page.part(kind)
    if rng.random() < 0.95:
        page.article()
    for kind in ("share", "readers", "side", "advert", "form", "notice", "foot"):
        if rng.random() < 0.4 and not bare:
            page.part(kind)
    return "<body>" + "".join(page.out), page.main
