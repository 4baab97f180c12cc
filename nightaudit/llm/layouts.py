"""Synthetic web pages with labelled main text, used to train the default extractor.

Node features use only the length of a text, so random words are sufficient. Pages vary in layout
(semantic tags, named divs, opaque class names or tables) and in the boilerplate around and within
the article.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Maps each page section to its semantic tags and commonly used class names.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar page-head top"),
    "menu": ("nav", "nav menu navbar main-nav main-menu breadcrumbs navigation"),
    "notice": (
        "div dialog aside p",
        "cookie-banner notice consent alert modal gdpr-notice",
    ),
    "advert": ("div aside p", "ad ads advert ad-slot sponsored promo advertisement"),
    "sidebar": ("aside", "sidebar widget-area side right-rail related-posts popular"),
    "links": (
        "aside nav footer",
        "share social-share tags related pagination post-meta",
    ),
    "form": ("form", "newsletter subscribe signup-box search"),
    "comments": (
        "section div",
        "comments comment-list discussion responses comments-area",
    ),
    "comment": ("article div li", "comment comment-body reply"),
    "footer": ("footer", "footer site-footer page-footer legal copyright"),
    "main": ("main", "main content main-content container page"),
    "article": (
        "article article main",
        "article post entry story content post-with-comments",
    ),
    "headline": ("header", "entry-header post-header article-head"),
    "body": ("div section", "entry-content post-body article-body story-text prose"),
    "wrapper": (
        "div",
        "wrapper page layout row container sidebar-layout content-and-sidebar",
    ),
}


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` synthetic ``(html, main_text)`` pairs."""
    for page_index in range(count):
        layout = _Layout(random.Random(f"{seed} {page_index}"))
        yield layout.page(), "\n\n".join(layout.main_blocks)


class _Layout:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(
            ["semantic", "semantic", "named", "named", "mixed", "bare"]
        )
        self.main_blocks: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, **probabilities: float) -> str:
        return "".join(
            getattr(self, f"_{name}")()
            for name, p in probabilities.items()
            if self._maybe(p)
        )

    def _between(self, low: int, high: int) -> int:
        """Sample a log-uniform integer between ``low`` and ``high``, inclusive."""
        return int(low * ((high + 1) / low) ** self._chance.random())

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._between(min_words, max_words)
        return " ".join(f"{self._chance.getrandbits(22):x}" for _ in range(count))

    def _part(self, name: str, inner_html: str) -> str:
        semantic_tag, css_class = (
            self._chance.choice(choices.split()) for choices in _PAGE_SECTIONS[name]
        )
        style = self._style
        if style == "mixed":
            style = self._chance.choice(["semantic", "named", "bare"])
        if style == "bare":
            tag = "div"
            attribute = f' class="x{self._between(1, 99)}z"' * self._maybe(0.7)
        elif style == "named":
            tag = "div"
            attribute = f' {self._chance.choice(["class", "id"])}="{css_class}"'
        else:
            needs_class = (
                semantic_tag in ("div", "section", "li", "p") or name == "comment"
            )
            tag = semantic_tag
            attribute = f' class="{css_class}"' * (needs_class or self._maybe(0.3))
        if tag == "p" and "<p" in inner_html:
            tag = "div"
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def _link_list(self, max_words: int) -> str:
        count = self._between(2, 9)
        links = [f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(count)]
        if self._maybe(0.3):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _remark(self, min_words: int, max_words: int) -> str:
        text = self._words(
            min_words, max_words
        ) + f' <a href="/">{self._words(1, 3)}</a>' * self._maybe(0.4)
        return f"<p>{text}</p>" if self._maybe(0.5) else text

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" * self._maybe(0.6)

    def _header(self) -> str:
        tag = self._chance.choice(["h1", "div", "div", "p"])
        site_name = self._words(1, 4)
        site_name = f'<a href="/">{site_name}</a>' if self._maybe(0.5) else site_name
        tagline = f"<p>{self._words(3, 12)}</p>" * self._maybe(0.3)
        return self._part(
            "header", f"<{tag}>{site_name}</{tag}>{tagline}{self._some(menu=0.6)}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def _notice(self) -> str:
        return self._part("notice", self._remark(8, 60) + "<button>OK</button>")

    def _advert(self) -> str:
        return self._part("advert", self._remark(1, 40))

    def _links(self) -> str:
        return self._part("links", self._caption() + self._link_list(8))

    def _sidebar(self) -> str:
        widgets = (
            self._caption()
            + (self._link_list(9) if self._maybe(0.6) else self._remark(10, 90))
            for _ in range(self._between(1, 3))
        )
        template = self._chance.choice(["<div>{}</div>", "{}"])
        return self._part("sidebar", "".join(map(template.format, widgets)))

    def _teasers(self) -> str:
        tag = self._chance.choice(["article", "div"])
        cards = (
            f"<{tag}><h3><a>{self._words(2, 9)}</a></h3><p>{self._words(6, 40)}</p></{tag}>"
            for _ in range(self._between(2, 5))
        )
        return f"<div>{self._caption()}{''.join(cards)}</div>"

    def _form(self) -> str:
        fields = f"{self._remark(3, 30)}<label>{self._words(1, 3)}</label><input>"
        return self._part("form", f"<form>{fields}</form>")

    def _footer(self) -> str:
        return self._part(
            "footer", self._link_list(2) * self._maybe(0.5) + self._remark(3, 50)
        )

    def _comments(self) -> str:
        template = self._part("comment", "{}" + "<a>Reply</a>" * self._maybe(0.3))
        author = self._chance.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        comments = (
            template.format(
                f"{author.format(self._words(1, 4))}<p>{self._words(4, 150)}</p>"
            )
            for _ in range(self._between(1, 8))
        )
        return self._part("comments", self._caption() + "".join(comments))

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block, sometimes with inline markup, and record it as main text."""
        text = self._words(min_words, max_words)
        self.main_blocks.append(text)
        words = text.split()
        if tag == "p" and min_words == 1 and self._maybe(0.1):
            words = [f"<a>{text}</a>"]
        elif self._maybe(0.3):
            inline_tag = self._chance.choice(
                ["a", "b", "em", "span"] if len(words) > 3 else ["b"]
            )
            start = self._chance.randrange(len(words))
            words[start] = f"<{inline_tag}>{words[start]}"
            words[
                min(start + self._between(1, 3) - 1, len(words) - 1)
            ] += f"</{inline_tag}>"
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<br><br>"
        )

    def _section(self, paragraph_tag: str, n_blocks: int) -> str:
        parts = [
            self._main(
                paragraph_tag, 30 if self._style in ("bare", "mixed") else 1, 200
            )
        ]
        for _ in range(n_blocks - 1):
            kind, rows = self._chance.randrange(24), range(self._between(2, 4))
            if kind < 2:
                parts.append(self._main(self._chance.choice(["h2", "h3"]), 1, 9))
            elif kind == 2:
                parts.append(
                    f"<ul>{''.join(self._main('li', 1, 25) for _ in rows)}</ul>"
                )
            elif kind == 3:
                parts.append(f"<blockquote>{self._main('p', 5, 60)}</blockquote>")
            elif kind == 4:
                parts.append(
                    self._main(self._chance.choice(["pre", "blockquote"]), 2, 40)
                )
            elif kind == 5:
                cells = (
                    f"<tr>{self._main('td', 1, 5)}{self._main('td', 1, 9)}</tr>"
                    for _ in rows
                )
                parts.append(f"<table>{''.join(cells)}</table>")
            elif kind == 6:
                parts.append(f"<figure><img>{self._main('figcaption', 2, 20)}</figure>")
            elif kind < 10 and self._style in ("semantic", "named"):
                parts.append(
                    self._some(advert=0.5, links=0.2, form=0.1, sidebar=0.1, notice=0.1)
                )
            else:
                parts.append(
                    self._main(paragraph_tag, 1 if self._maybe(0.3) else 20, 200)
                )
        return "".join(parts)

    def _article(self) -> str:
        title = (
            self._main("h1" if self._maybe(0.8) else "h2", 1, 14)
            if self._maybe(0.92)
            else ""
        )
        if title and self._maybe(0.25):
            title = self._part("headline", title)
        paragraph_tag = self._chance.choice(["p"] * 8 + ["div", ""])
        if self._maybe(0.15):
            template = self._part("body", "{}")
            n_sections = self._between(2, 4)
            sections = (
                self._section(paragraph_tag, self._between(1, 6))
                for _ in range(n_sections)
            )
            body = "".join(map(template.format, sections))
        else:
            body = self._section(
                paragraph_tag, self._between(1, 60 if self._maybe(0.1) else 14)
            )
            body = self._part("body", body) if self._maybe(0.35) else body
        boilerplate = self._some(links=0.25, comments=0.1)
        if self._style in ("semantic", "named") and self._maybe(0.12):
            return title + body + boilerplate
        return self._part("article", title + body + boilerplate)

    def page(self) -> str:
        if self._maybe(0.03):
            return self._section(
                self._chance.choice(["p", "div", ""]), self._between(1, 4)
            )
        has_article = self._style in ("bare", "mixed") or self._maybe(0.88)
        if not has_article and self._maybe(0.5):
            return self._some(header=0.3, menu=0.5, advert=0.3, sidebar=0.2, footer=0.5)
        column = self._some(menu=0.1, advert=0.1) + self._some(article=has_article)
        column += self._some(
            links=0.2, advert=0.15, teasers=0.15, comments=0.4, form=0.15
        )
        sidebar = self._some(sidebar=0.5)
        if self._maybe(0.1):
            content = (
                f"<table><tr><td>{self._link_list(2)}<td>{column}<td>{sidebar}</table>"
            )
        else:
            column = self._part("main", column) if self._maybe(0.5) else column
            content = sidebar + column if self._maybe(0.3) else column + sidebar
            content = self._part("wrapper", content) if self._maybe(0.4) else content
        body = self._some(notice=0.25, header=0.6, menu=0.6, advert=0.35) + content
        body += self._some(footer=0.9, notice=0.15)
        if self._maybe(0.3):
            body = (
                f"<form>{body}</form>"
                if self._maybe(0.1)
                else self._part("wrapper", body)
            )
        return f"<html><head><title>{self._words(2, 9)}</title></head><body>{body}</body></html>"
