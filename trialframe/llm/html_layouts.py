"""Generate labelled synthetic pages in common web layouts as training data for the block labeller.

Each page is an article surrounded by boilerplate. A section has a semantic tag, a descriptive
class name or no markup hint at all, so the labeller has to learn from context as well as names.
The body text is random so that the model does not learn to rely on topic or language.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

from trialframe.llm.html_blocks import LABEL_ATTRIBUTE

# The semantic tag and common class names and roles of each page section.
PAGE_SECTIONS = {
    "article": (
        "article",
        "article post entry story content post-body entry-content main text",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination links",
    ),
    "header": ("header", "header site-header masthead topbar top banner brand"),
    "footer": ("footer", "footer site-footer foot bottom copyright legal contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail related recommended more complementary",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice alert popup modal banner gdpr paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement sponsor sponsored promo ad-slot banner",
    ),
    "form": ("form", "newsletter subscribe signup search login form share social tags"),
    "comments": (
        "",
        "comments comment comment-list discussion responses replies reviews thread",
    ),
}
# Class names that can appear on any section or wrapper element.
GENERIC_CLASS_NAMES = (
    "wrap wrapper container inner row col box block page site layout body item".split()
)

# Typical phrases for each type of boilerplate section.
BOILERPLATE_PHRASES = {
    "header": ("Sign in", "Skip to content", "Menu"),
    "footer": ("© All rights reserved.", "Privacy policy · Terms of use", "Contact us"),
    "sidebar": ("Related articles", "Most read", "About the author"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all",
        "Enable JavaScript",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save"),
    "form": ("Subscribe to our newsletter", "Share this", "Your email address"),
    "comments": ("Comments", "Reply", "Leave a comment", "wrote:"),
}


def generate_pages(count: int, seed: int = 0) -> Iterator[str]:
    """Yield ``count`` synthetic pages with the main text labelled by :data:`LABEL_ATTRIBUTE`."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    vocabulary = [
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(5000)
    ]
    for _ in range(count):
        yield _PageGenerator(rng, rng.sample(vocabulary, rng.choice([30, 300]))).html()


class _PageGenerator:
    """Generates a single page with its own vocabulary and randomly chosen markup style."""

    def __init__(self, rng: random.Random, words: list[str]) -> None:
        self.draw, self.words = rng, words
        self.semantic = rng.choice([0.0, 0.5, 1.0])
        self.named = rng.choice([0.0, 0.9, 1.0, 1.0])
        self.in_table = not self.semantic and self._chance(0.35)
        self.paragraph_tag = rng.choices(["p", "div"], [9, 1])[0]

    def html(self) -> str:
        """Render the full page."""
        top = self._some(
            header=0.7, menu=0.9, notice=0.3, advert=0.4, form=0.15, sidebar=0.2
        )
        side = self._some(comments=0.5, sidebar=0.5, advert=0.25, form=0.25, menu=0.15)
        bottom = self._some(footer=0.9) + self._some(notice=0.2)
        article = self._article()
        main_tag = "main" if self._chance(self.semantic / 2) else "div"
        middle = self.draw.choice(
            [
                article + side,
                _render_tag(main_tag, article + side),
                _render_tag(main_tag, article) + side,
            ]
        )
        if self.in_table:
            cells = top + article + side + bottom
            rows = self.draw.choice(
                [cells, _render_tag("tr", cells), _render_tag("tbody", cells)]
            )
            return _render_tag("body", _render_tag("table", rows))
        return _render_tag("body", self._wrapped(top + middle + bottom))

    def _article(self) -> str:
        title = _render_tag(self.draw.choice(["h1", "h1", "h2"]), self._text(1, 14))
        title = self.draw.choices(
            [title, _render_tag("header", title), ""], [16, 2 * self.semantic, 2]
        )[0]
        passages = [
            self._passage() for _ in range(self.draw.choice([0, 1, 2, 4, 6, 9, 14, 30]))
        ]
        inline_boilerplate = self._some(
            True, advert=0.25, form=0.15, sidebar=0.15, notice=0.05, menu=0.08
        )
        passages.insert(self.draw.randint(0, len(passages)), inline_boilerplate)
        if self.paragraph_tag == "p" and self._chance(0.15):
            ad_text = self.draw.choice(["{}", '<a href="/">{}</a>']).format(
                self._text(1, 15)
            )
            advert = _render_tag("div", ad_text, f' {LABEL_ATTRIBUTE}="0"')
            passages.insert(self.draw.randint(0, len(passages)), advert)
        body = _render_tag(self.paragraph_tag, self._text(1, 120)) + "".join(passages)
        if self._chance(0.3):
            body = _render_tag("div", body, self._attribute("article"))
        trailing_boilerplate = self._some(True, comments=0.15, footer=0.1)
        return self._part("article", title + self._wrapped(body) + trailing_boilerplate)

    def _passage(self) -> str:
        rng, text = self.draw, self._text
        if self._chance(0.75):
            link = f' <a href="/">{text(1, 7)}</a> {text(0, 12)}' * self._chance(0.2)
            return _render_tag(
                self.paragraph_tag, text(1, rng.choice([3, 20, 80, 150])) + link
            )
        renderers = (
            lambda: _render_tag(
                rng.choice(["h2", "h3", "h4", "pre", "blockquote"]), text(1, 12)
            ),
            lambda: _render_tag(
                "section", _render_tag("h2", text(1, 8)) + _render_tag("p", text(5, 90))
            ),
            lambda: _render_tag("blockquote", _render_tag("p", text(5, 50))),
            lambda: _render_tag("figure", _render_tag("figcaption", text(2, 20))),
            lambda: _render_tag(
                rng.choice(["ul", "ol"]),
                self._several(lambda: _render_tag("li", text(1, 25))),
            ),
            self._data_table,
            lambda: _render_tag(
                "dl", _render_tag("dt", text(1, 3)) + _render_tag("dd", text(3, 30))
            ),
        )
        return rng.choice(renderers)()

    def _data_table(self) -> str:
        max_words = self.draw.choice([1, 3, 9])

        def render_row(cell_tag: str) -> str:
            return _render_tag(
                "tr",
                "".join(
                    _render_tag(cell_tag, self._text(1, max_words)) for _ in range(2)
                ),
            )

        head = render_row("th") * self._chance(0.6)
        body = self._several(lambda: render_row("td"))
        grouped = _render_tag("thead", head) + _render_tag("tbody", body)
        return _render_tag("table", self.draw.choice([head + body, grouped]))

    def _some(self, require_hint: bool = False, **probabilities: float) -> str:
        """Render a random subset of boilerplate sections in random order.

        If ``require_hint`` is set, each section gets a semantic tag or a descriptive class name.
        """
        sections = [
            section
            for section, probability in probabilities.items()
            if self._chance(probability)
        ]
        self.draw.shuffle(sections)
        return "".join(
            self._part(section, self._furniture(section), require_hint)
            for section in sections
        )

    def _furniture(self, section: str) -> str:
        if section == "menu":
            return self._links()
        rng = self.draw
        phrase = (
            rng.choice(BOILERPLATE_PHRASES[section])
            if self._chance(0.5)
            else self._text(1, 4)
        )
        heading = _render_tag(
            rng.choice(["h1" if section == "header" else "h2", "h3", "h4", "div"]),
            phrase,
        )
        if section == "comments":
            item_tag = rng.choice(["div", "div", "li", "article", "blockquote"])
            items = self._several(lambda: _render_tag(item_tag, self._comment()))
            return heading * self._chance(0.7) + (
                _render_tag("ol", items) if item_tag == "li" else items
            )
        text = f"{phrase} {self._text(1, rng.choice([8, 20, 70]))}"
        text = rng.choice(
            [
                text,
                _render_tag("p", text),
                _render_tag("p", text) + _render_tag("p", self._text(3, 60)),
            ]
        )
        return heading * self._chance(0.35) + text + self._links() * self._chance(0.4)

    def _comment(self) -> str:
        byline = _render_tag(
            self.draw.choice(["div", "b", "h4", "p"]), self._text(1, 4)
        )
        reply = '<a href="/">Reply</a>' * self._chance(0.3)
        return byline * self._chance(0.7) + _render_tag("p", self._text(3, 90)) + reply

    def _links(self) -> str:
        item_tag = self.draw.choice(["li", "li", "span", "p"])
        max_words = self.draw.choice([2, 2, 10])
        links = self._several(
            lambda: _render_tag(
                item_tag, f'<a href="/">{self._text(1, max_words)}</a> '
            )
        )
        return _render_tag("ul", links) if item_tag == "li" else links

    def _part(self, section: str, content: str, require_hint: bool = False) -> str:
        label = f' {LABEL_ATTRIBUTE}="{int(section == "article")}"'
        semantic_probability = (
            self.semantic / 4 if section in ("advert", "notice") else self.semantic
        )
        if PAGE_SECTIONS[section][0] and self._chance(semantic_probability):
            tag = (
                "main"
                if section == "article" and self._chance(0.3)
                else PAGE_SECTIONS[section][0]
            )
            return _render_tag(
                tag, content, label + self._attribute(section) * self._chance(0.3)
            )
        if self.in_table and not require_hint:
            cell = _render_tag(
                "td", content, label + self._attribute(section) * self._chance(0.4)
            )
            return self.draw.choice(
                [cell, _render_tag("tr", cell), _render_tag("tr", cell)]
            )
        tags = ["div", "div", "div", "section", "div" if "<" in content else "p"]
        return _render_tag(
            self.draw.choice(tags),
            content,
            label + self._attribute(section, require_hint),
        )

    def _attribute(self, section: str, require_hint: bool = False) -> str:
        class_names = [self.draw.choice(GENERIC_CLASS_NAMES)] * self._chance(0.3)
        if require_hint or self._chance(self.named):
            class_names.append(self.draw.choice(PAGE_SECTIONS[section][1].split()))
            class_names += [
                self.draw.choice(PAGE_SECTIONS["article"][1].split())
            ] * self._chance(0.1)
        return f' class="{" ".join(class_names)}"'

    def _wrapped(self, content: str) -> str:
        while self._chance(0.3):
            content = _render_tag(
                "div", content, f' class="{self.draw.choice(GENERIC_CLASS_NAMES)}"'
            )
        return content

    def _text(self, min_words: int, max_words: int) -> str:
        words = self.draw.choices(self.words, k=self.draw.randint(min_words, max_words))
        return " ".join(words) + "." * self._chance(0.8 if max_words > 15 else 0.4)

    def _several(self, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.draw.randint(1, 6)))

    def _chance(self, probability: float) -> bool:
        return self.draw.random() < probability


def _render_tag(name: str, content: str, attributes: str = "") -> str:
    return f"<{name}{attributes}>{content}</{name}>"
