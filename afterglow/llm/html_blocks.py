"""Parse HTML into leaf blocks: runs of text, each with a bitmask of its tag path features."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

# Elements that start a new block, void elements, and elements whose content is never body text.
BLOCK_TAGS = """address article aside blockquote body br caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu
    nav ol p pre section summary table td th tr ul""".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Keywords in tag names, roles, ids and class names that identify the regions of a page.
REGION_KEYWORDS = {
    "content": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar",
    "header": "banner branding header masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "sharing": "share sharing social",
    "comments": "comment comments discussion replies reply respond responses",
}
_CLASS_BUCKETS = 16

# A tag path is encoded as an integer bitmask of these features.
PATH_FEATURES = [
    *(f"in {region}" for region in REGION_KEYWORDS),
    "content is innermost",
    "furniture within content",
    *(f"under {tag}" for tag in BLOCK_TAGS),
    *(f"leaf {tag}" for tag in BLOCK_TAGS),
    *(f"class {bucket}" for bucket in range(_CLASS_BUCKETS)),
    "link",
    "unseen",
]
FEATURE_BITS = {feature: 1 << index for index, feature in enumerate(PATH_FEATURES)}
BOILERPLATE_MASK = sum(
    FEATURE_BITS[f"in {region}"] for region in REGION_KEYWORDS if region != "content"
)

_REGION_BITS = {
    w: FEATURE_BITS[f"in {region}"]
    for region, ws in REGION_KEYWORDS.items()
    for w in ws.split()
}
_TAG_BITS = {
    tag: FEATURE_BITS[f"under {tag}"] | FEATURE_BITS[f"leaf {tag}"]
    for tag in BLOCK_TAGS
}
_LEAF_MASK = sum(FEATURE_BITS[f"leaf {tag}"] for tag in BLOCK_TAGS)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A block of UTF-8 ``text``. ``path`` is the bitmask of features common to all of the text."""

    text: bytes
    path: int
    link_share: float


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections. Treat them as comments, as browsers do.
    parser.feed((html or "").replace("<![", "<!?["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.blocks, self.pieces = [], []
        self.open, self.open_counts = [("", 0)], Counter()
        self.common_path, self.link_chars = -1, 0

    def handle_starttag(self, tag, attrs):
        if tag in _TAG_BITS:
            self.end_block()
            if tag != "br" and self.open_counts["p"] and self._is_outside_controls():
                self.handle_endtag("p")
            while self.open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.open[-1][0])
        if tag not in _VOID_TAGS:
            self.open.append((tag, _extend_path_features(self.open[-1][1], tag, attrs)))
            self.open_counts[tag] += 1

    def handle_endtag(self, tag):
        if tag in _TAG_BITS:
            self.end_block()
        closed_tag = None
        while self.open_counts[tag] and closed_tag != tag:
            closed_tag, _ = self.open.pop()
            self.open_counts[closed_tag] -= 1

    def handle_data(self, data):
        path = self.open[-1][1]
        if not path & FEATURE_BITS["unseen"]:
            self.pieces.append(data)
            if not data.isspace():
                self.common_path &= path
                self.link_chars += len(data) if path & FEATURE_BITS["link"] else 0

    def _is_outside_controls(self) -> bool:
        return not self.open[-1][1] & FEATURE_BITS["unseen"] or not any(
            map(self.open_counts.get, _INVISIBLE_TAGS)
        )

    def end_block(self) -> None:
        if self.common_path != -1:
            text = "".join(self.pieces)
            collapsed = b" ".join(text.encode(errors="replace").split())
            self.blocks.append(
                Block(collapsed, self.common_path, self.link_chars / len(text))
            )
        self.pieces, self.common_path, self.link_chars = [], -1, 0


def _extend_path_features(
    path: int, tag: str, attrs: list[tuple[str, str | None]]
) -> int:
    """Return the feature bitmask of the element ``tag``, given its parent's bitmask ``path``."""
    region_bits = _REGION_BITS.get(tag, 0)
    for name, value in attrs if tag not in ("html", "body") else ():
        if name in ("class", "id", "role", "itemprop"):
            for word in map(str.lower, _NAME_TOKEN_PATTERN.findall(value or "")):
                region_bits |= _REGION_BITS.get(word, 0)
                path |= FEATURE_BITS[f"class {crc32(word.encode()) % _CLASS_BUCKETS}"]
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            path |= FEATURE_BITS["unseen"]
    if region_bits & BOILERPLATE_MASK:
        path &= ~FEATURE_BITS["content is innermost"]
        path |= (
            FEATURE_BITS["furniture within content"]
            if path & FEATURE_BITS["in content"]
            else 0
        )
    elif region_bits:
        path |= FEATURE_BITS["content is innermost"]
    if tag in _TAG_BITS:
        path = path & ~_LEAF_MASK | _TAG_BITS[tag]
    elif tag == "a":
        path |= FEATURE_BITS["link"]
    elif tag in _INVISIBLE_TAGS:
        path |= FEATURE_BITS["unseen"]
    return path | region_bits
