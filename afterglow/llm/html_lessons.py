"""Generate training examples for the block labeller from unlabelled pages.

Pages with semantic article markup are labelled from that markup. The labeller is needed most where
markup is uninformative, so sampled text is also placed in synthetic layouts with known labels:
some with semantic elements, some with descriptive class names, and some with generic containers.
"""

from random import Random

from afterglow.llm.html_blocks import (
    FEATURE_BITS,
    BOILERPLATE_MASK,
    REGION_KEYWORDS,
    Block,
    parse_leaf_blocks,
)

TrainingExample = tuple[list[Block], list[bool]]

_REGION_TAGS = {
    "content": "article main",
    "menu": "nav",
    "sidebar": "aside",
    "notice": "dialog aside",
}
_REGION_TAGS |= {"header": "header", "footer": "footer", "form": "form"}
_GENERIC_CLASS_NAMES = (
    "box col container grid inner item left panel right row unit wrap".split()
)
# Typical phrases for each type of boilerplate region.
_BOILERPLATE_PHRASES = {
    "menu": "Home|About|Contact|News|Menu|Next|Previous|Log in",
    "header": "Welcome|Skip to content|Sign in",
    "footer": "©|Copyright ©|All rights reserved.|Privacy policy|Terms of use|Powered by",
    "sidebar": "Related|Popular posts|Read more|Archives|Categories|You may also like",
    "notice": "We use cookies|This site uses cookies|Accept all cookies|By continuing you agree",
    "advert": "Advertisement|Sponsored|Buy now|Special offer",
    "form": "Subscribe to our newsletter|Search|Your email|Sign up",
    "sharing": "Share|Share this|Print|Email|Follow us",
    "comments": "Comments|Leave a reply|Reader comments|Responses",
}
# Prefix that marks each article block of a synthetic page. It is stripped after labelling.
_LABEL_MARKER = ""


def lesson_from_markup(blocks: list[Block]) -> TrainingExample | None:
    """Label a page by its ``article`` element, falling back to ``main``; None if it has neither."""

    def is_content(path: int) -> bool:
        is_title = (
            path & FEATURE_BITS["furniture within content"]
            and path & FEATURE_BITS["leaf h1"]
        )
        return (
            not path
            & BOILERPLATE_MASK
            & ~(FEATURE_BITS["in header"] if is_title else 0)
        )

    for container_bit in (FEATURE_BITS["under article"], FEATURE_BITS["under main"]):
        labels = [
            bool(block.path & container_bit) and is_content(block.path)
            for block in blocks
        ]
        if any(labels):
            return blocks, labels
    return None


def generate_synthetic_example(words: list[str], seed: int) -> TrainingExample:
    """Generate a labelled page with a random layout from ``words``, which must contain no markup."""
    blocks = parse_leaf_blocks(_LayoutGenerator(words, Random(seed)).page())
    marker = _LABEL_MARKER.encode()
    labels = [block.text.startswith(marker) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(marker)) for block in blocks
    ], labels


class _LayoutGenerator:
    def __init__(self, words: list[str], rng: Random):
        self.words, self.random = words, rng
        self.style = rng.choices(["semantic", "named", "anonymous"], [3, 3, 2])[0]

    def page(self) -> str:
        main_html = self.article() + self.some(
            "sharing", "comments", "sidebar", "form", "advert"
        )
        if self.style != "anonymous" and self.chance(0.4):
            main_html = self.region("content", self.some("menu") + main_html)
        top_html = self.some("notice", "header", "menu", "menu", "advert", "sidebar")
        page = (
            top_html
            + main_html
            + self.some("sidebar", "advert", "notice")
            + self.some("footer") * 2
        )
        wrappers = ["", "div", "div class=has-sidebar", "form", "td"]
        (wrapper,) = self.random.choices(wrappers, [9, 6, 1, 1, 1])
        return f"<body><{wrapper}>{page}" if wrapper else f"<body>{page}"

    def article(self) -> str:
        title = self.block(self.random.choice(["h1", "h1", "h2"]), 2, 12) * self.chance(
            0.9
        )
        if self.style != "anonymous" and self.chance(0.25):
            title = self.region("header", title)
        tag = self.random.choice(["p", "p", "p", "div", "br"])
        parts = [self.block(tag, 5, 120)]
        for _ in range(self.random.choice([0, 1, 2, 4, 7, 12])):
            parts += [
                self.insert() if self.chance(0.3) else "",
                self.block(tag, 1, 150),
            ]
        body = "".join(parts)
        if self.chance(0.3):
            body = self.random.choice([self.box(body), f"<section>{body}</section>"])
        footer = self.some("sharing", "footer", "comments") if self.chance(0.3) else ""
        return self.region("content", title + body + footer)

    def insert(self) -> str:
        """Generate a content or boilerplate element to insert between two paragraphs."""
        outer_tag, tag, count = self.random.choice(
            [("ul", "li", 3), ("ol", "li", 2), ("table", "td", 4), ("table", "th", 2)]
            + [("dl", "dd", 2), ("blockquote", "p", 1), ("figure", "figcaption", 1)]
            + [("", "", 0)] * 4
            + [
                ("span", tag, 1)
                for tag in ("h2", "h2", "h3", "h4", "pre", "blockquote")
            ]
        )
        if not tag:
            extra_regions = ["sidebar", "form", "notice", "menu"] * (
                self.style != "anonymous"
            )
            return self.furniture(
                self.random.choice(["advert", "advert", "sharing", *extra_regions])
            )
        items = "".join(self.block(tag, 1, 25) for _ in range(count))
        return f"<{outer_tag}>{'<tr>' * (outer_tag == 'table')}{items}</{outer_tag}>"

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        text = _LABEL_MARKER + self.text(min_words, max_words)
        if len(text) > 80 and self.chance(0.2):
            text += f" <a>{self.text(1, 4)}</a> {self.text(1, 20)}"
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def some(self, *regions: str) -> str:
        selected = [region for region in regions if self.chance(0.45)]
        return "".join(map(self.furniture, self.random.sample(selected, len(selected))))

    def furniture(self, region: str) -> str:
        has_cues = self.style == "anonymous" or self.chance(0.4)
        phrase = (
            self.random.choice(_BOILERPLATE_PHRASES[region].split("|"))
            if has_cues
            else self.text(1, 3)
        )
        heading = self.random.choice(
            ["h1" if region == "header" else "h2", "h3", "h4", "div"]
        )
        heading = f"<{heading}>{phrase}</{heading}>"
        max_words = 25 if has_cues else 100
        tag = self.random.choice(["p", "span", "div"])
        if region == "comments":
            count = self.random.randint(1, 4)
            inner_html = heading + "".join(self.comment(has_cues) for _ in range(count))
        elif region in ("menu", "sharing"):
            inner_html = self.links(phrase)
        elif region in ("header", "sidebar"):
            blurb = f"<{tag}>{self.text(3, max_words)}</{tag}>" * self.chance(0.5)
            inner_html = (
                heading
                + blurb
                + self.links(self.text(1, 8)) * (has_cues or self.chance(0.6))
            )
        else:
            inner_html = f"<{tag}>{phrase} {self.text(1, max_words)}</{tag}>"
            links = self.links("") * self.chance(0.3)
            inner_html = (
                f"<a>{inner_html}</a>" if self.chance(0.2) else inner_html + links
            )
        return self.region(region, inner_html)

    def comment(self, has_cues: bool) -> str:
        byline_suffix = self.random.choice(["says:", "wrote:", "2 days ago", ""])
        author = f"<div>{self.text(1, 2)} {byline_suffix}</div>" * (
            has_cues or self.chance(0.5)
        )
        inner_html = (
            f"{author}<p>{self.text(3, 100)}</p>{'<a>Reply</a>' * self.chance(0.4)}"
        )
        return self.region(
            self.random.choice(["comments", "comments", "content"]), inner_html
        )

    def links(self, first_label: str) -> str:
        max_words = self.random.choice([1, 2, 10])
        labels = [
            first_label,
            *(self.text(1, max_words) for _ in range(self.random.randint(1, 5))),
        ]
        template = self.random.choice(
            ["<li><a>{}</a></li>"] * 3 + ["<a>{}</a> | ", "<p><a>{}</a></p>"]
        )
        items = "".join(map(template.format, labels))
        return (
            f"<ul>{items}</ul>" if template.startswith("<li") else f"<div>{items}</div>"
        )

    def region(self, region: str, inner_html: str) -> str:
        if self.style == "anonymous":
            return self.box(inner_html)
        if self.style == "semantic" and region in _REGION_TAGS and self.chance(0.85):
            tag = self.random.choice(_REGION_TAGS[region].split())
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self.random.choice(["div", "div", "div", "section"])
        return f"<{tag} class={self.random.choice(REGION_KEYWORDS[region].split())}>{inner_html}</{tag}>"

    def box(self, inner_html: str) -> str:
        return f"<div class='{self.random.choice(_GENERIC_CLASS_NAMES) * self.chance(0.7)}'>{inner_html}</div>"

    def text(self, min_words: int, max_words: int) -> str:
        count = min_words + round((max_words - min_words) * self.random.random() ** 2)
        start = self.random.randrange(len(self.words))
        return " ".join(
            self.words[(start + step) % len(self.words)] for step in range(count)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
