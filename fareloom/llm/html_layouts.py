"""Synthetic labelled pages for training the extraction model on common web layouts.

Crawled pages are unlabelled, and pages with ``article`` markup are not representative of those without
it. The generated pages cover the variation the model must handle: semantic tags or plain ``div``s,
descriptive or meaningless class names, wrappers, layout tables, and boilerplate around and inside
the article. The filler text uses one letter for article content and another for everything else.
"""

import random
from collections.abc import Callable

ARTICLE_LETTER, OTHER_LETTER = "x", "o"


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic = self.random.choice([0, 0, 0.6, 1])
        self.named = self.random.choice([0, 0, 0.6, 1, 1])
        self.paragraph = self.random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def count(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly between ``low`` and ``high``, favouring smaller values."""
        return round(low * (high / low) ** self.random.random())

    def several(self, low: int, high: int, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self.count(low, high)))

    def some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(factory() for factory in factories if self.chance(probability))

    def words(self, low: int, high: int, letter: str = OTHER_LETTER) -> str:
        suffixes = self.random.choices(
            ["", ",", "."], [12, 1, 1], k=self.count(low, high)
        )
        return " ".join(letter * 5 + suffix for suffix in suffixes)

    def box(self, content: str, class_name: str = "", tag: str = "div") -> str:
        tag = tag if self.chance(self.semantic) else "div"
        return f'<{tag} class="{class_name if self.chance(self.named) else "c"}">{content}</{tag}>'

    def text(self, low: int, high: int) -> str:
        return self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"]
        ).format(self.words(low, high))

    def heading(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(max(max_words // 3, 1), max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        template = self.random.choice(
            ["{} ", "{} | ", "<div>{}</div>", "<p>{}</p>", "{}<br>"]
        )
        return self.several(2, 7, lambda: template.format(self.link(max_words)))

    def menu(self) -> str:
        return self.box(self.links(), "menu", "nav")

    def masthead(self) -> str:
        site_name = self.random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", '<a href="/">{}</a>']
        ).format(self.words(1, 4))
        return self.box(
            site_name + self.some(0.4, lambda: self.text(3, 15), self.menu, self.form),
            "header",
            "header",
        )

    def notice(self) -> str:
        message = self.several(1, 3, lambda: self.text(6, 60))
        return self.box(
            message + self.some(0.4, self.link, lambda: "<button>oo</button>"), "notice"
        )

    def advert(self) -> str:
        content = (
            self.link(12)
            if self.chance(0.3)
            else self.text(3, 40) + self.some(0.4, self.link)
        )
        return self.box(content, "advert", self.random.choice(["div", "aside"]))

    def form(self) -> str:
        fields = f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>"
        intro = self.some(0.5, self.heading, lambda: self.text(4, 30))
        if self.chance(0.6):
            return f"<form>{intro}{fields}</form>"
        return self.box(f"{intro}<form>{fields}</form>", "form")

    def related(self) -> str:
        template = self.random.choice(
            ["<article>{}</article>", "<div>{}</div>", '<div class="post">{}</div>']
        )

        def make_teaser() -> str:
            return template.format(f"<h3>{self.link(9)}</h3>{self.text(8, 40)}")

        entries = (
            self.links(10) if self.chance(0.65) else self.several(2, 4, make_teaser)
        )
        return self.box(self.some(0.6, self.heading) + entries, "related")

    def sidebar(self) -> str:
        factories = [
            self.related,
            self.advert,
            self.form,
            lambda: self.links(6),
            lambda: self.text(10, 90),
        ]
        widgets = self.several(
            1, 3, lambda: self.some(0.4, self.heading) + self.random.choice(factories)()
        )
        return self.box(widgets, "sidebar", "aside")

    def comments(self) -> str:
        author = self.random.choice(
            [
                "",
                "<b>oooo</b> ",
                "<div>oooo ooo</div>",
                '<p><a href="/">oooo</a> oo</p>',
            ]
        )
        reply_link = self.some(0.4, self.link)
        tag = self.random.choice(["div", "article", "li"])
        class_name = self.random.choice(["comment", "", "text"])
        thread = self.several(
            1,
            7,
            lambda: self.box(author + self.text(5, 120) + reply_link, class_name, tag),
        )
        if self.chance(0.25):
            thread = self.several(1, 5, lambda: f"<p>{self.words(8, 100)}</p>")
        return self.box(
            self.some(0.7, self.heading) + thread + self.some(0.3, self.form),
            "comments",
            "section",
        )

    def footer(self) -> str:
        content = self.some(0.5, self.links) + self.several(
            1, 2, lambda: self.text(3, 50)
        )
        return self.box(content, "footer", "footer")

    def prose(self) -> str:
        text = (
            self.words(2, 25, ARTICLE_LETTER)
            if self.chance(0.25)
            else self.words(20, 160, ARTICLE_LETTER)
        )
        if self.chance(0.25):
            template = self.random.choice(['<a href="/">{}</a>', "<em>{}</em>"])
            text += f" {template.format(self.words(1, 6, ARTICLE_LETTER))} {self.words(1, 20, ARTICLE_LETTER)}"
        return self.paragraph.format(text)

    def passage(self) -> str:
        def element_factory(tag: str, max_words: int) -> Callable[[], str]:
            return lambda: f"<{tag}>{self.words(1, max_words, ARTICLE_LETTER)}</{tag}>"

        factories = [
            element_factory("h2", 9),
            element_factory("h3", 9),
            element_factory("pre", 50),
            lambda: f"<blockquote>{element_factory('p', 60)()}</blockquote>",
            lambda: f"<figure><img>{element_factory('figcaption', 20)()}</figure>",
            lambda: f"<ul>{self.several(2, 5, element_factory('li', 30))}</ul>",
            lambda: f"<table>{self.several(1, 3, lambda: '<tr>' + self.several(2, 3, element_factory('td', 8)))}</table>",
        ]
        return self.some(0.25, self.random.choice(factories)) + self.prose()

    def body(self, max_passages: int) -> str:
        boilerplate = [self.advert, self.advert, self.related, self.form]
        return self.several(
            1,
            max_passages,
            lambda: self.passage() + self.some(0.08, self.random.choice(boilerplate)),
        )

    def article(self) -> str:
        tag = self.random.choice(["h1"] * 8 + ["h2", "h2", "div"])
        title = self.some(
            0.9, lambda: f"<{tag}>{self.words(2, 14, ARTICLE_LETTER)}</{tag}>"
        )
        title += self.some(
            0.25, lambda: f'<div class="byline">{self.words(2, 8)}</div>'
        )
        if self.chance(0.25):
            title = self.box(title, "entry-header", "header")
        body = (
            self.several(2, 4, lambda: self.box(self.body(4), "", "section"))
            if self.chance(0.2)
            else self.body(16)
        )
        if self.chance(0.35):
            body = self.box(body, "entry-content")
        footer = self.some(0.15, self.menu, self.related, self.comments)
        if self.chance(0.12):
            return title + self.box(body + footer, "post", "article")
        return self.box(
            title + body + footer,
            "post",
            self.random.choice(["article", "article", "main"]),
        )

    def page(self) -> str:
        content = self.some(0.15, self.menu, self.advert) + self.some(
            0.98, self.article
        )
        content += self.some(0.3, self.related, self.comments)
        if self.chance(0.5):
            content = self.box(content, self.random.choice(["main", ""]), "main")
        columns = [self.some(0.25, self.sidebar), content, self.some(0.4, self.sidebar)]
        header = (
            self.some(0.25, self.notice)
            + self.some(0.6, self.masthead, self.menu)
            + self.some(0.3, self.advert)
        )
        footer = self.some(0.15, self.comments, self.advert, self.form) + self.some(
            0.85, self.footer
        )
        content = "".join(columns)
        if self.chance(0.4):
            content = self.box(
                content, self.random.choice(["", "", "content", "has-sidebar"])
            )
        templates = ["{}"] * 8 + [
            "<div>{}</div>",
            "<div>{}</div>",
            "<form>{}</form>",
            '<div class="has-sidebar">{}</div>',
        ]
        return self.random.choice(templates).format(
            header + content + footer + self.some(0.15, self.notice)
        )

    def table_page(self) -> str:
        def make_cell(*factories: Callable[[], str]) -> str:
            return f"<td>{self.random.choice([*factories, lambda: self.text(3, 30)])()}"

        title = f"<b>{self.words(2, 12, ARTICLE_LETTER)}</b><br>"
        article = self.article() if self.chance(0.4) else title + self.body(16)
        content = f"{make_cell(self.links, self.menu)}<td>{article}{self.some(0.7, lambda: make_cell(self.sidebar))}"
        return f"<table><tr>{make_cell(self.masthead)}<tr>{content}<tr>{make_cell(self.footer)}</table>"

    def fragment(self) -> str:
        return self.several(1, 4, self.passage)


def generate_example_layouts(count: int) -> list[str]:
    """Generate ``count`` deterministic pages, including some table layouts and a few article-only fragments."""
    factories = (
        [_LayoutGenerator.page] * 17
        + [_LayoutGenerator.table_page] * 2
        + [_LayoutGenerator.fragment]
    )
    return [
        factories[seed % len(factories)](_LayoutGenerator(seed))
        for seed in range(count)
    ]
