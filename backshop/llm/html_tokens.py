"""Tokenize HTML, including malformed pages, into a sequence of tags and text runs.

Landmark elements and class names do not directly determine what is content. They assign each token a *zone*,
which combines with its kind into the feature used for scoring, such as "inside p" or "unmarked link words":

- "furniture": in an element whose name identifies it as boilerplate, such as a menu, advert or form;
- "hinted": in an element whose name only suggests boilerplate, such as `related-work`;
- "inside" or "outside": relative to the page's `article` element, or else its `main`, if it plausibly holds the content;
- "unmarked": none of the above.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Tag categories: void elements, block-level elements, and boilerplate around the article.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The zone already captures their semantics, so these tags are tokenized as plain containers.
_LANDMARK_TAGS = _BOILERPLATE_TAGS & BLOCK_TAGS | {"article", "main"}

# Keywords in class names, ids and roles that indicate menus, notices, adverts, sidebars and comments.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that only describe such an element's position or structure.
_NEUTRAL_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons container form global google icons inline inner "
    "item left link links list main mobile outer page panel post posts primary reader right secondary section site "
    "slot sticky stories text thread top unit user wrap wrapper".split()
)
# Class names with these prefixes describe a layout or a topic rather than the element itself.
_MODIFIER_PREFIX = re.compile(r"(?:has|with|without|no|tag|category)[-_]")

# A landmark with less than this fraction of the page's body text, and without its title, is treated as a teaser.
_MIN_LANDMARK_SHARE = 0.25

_MARKUP = re.compile(
    r"""<(?:
    !--.*?(?:-->|\Z)
    | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | (?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


class Token(NamedTuple):
    """A tag, or a text run with its word count in `words`."""

    kind: str
    zone: str
    text: str = ""
    words: int = 0


@dataclass(slots=True)
class _Element:
    """An HTML element with its boilerplate `cue`, content statistics (excluding nested boilerplate) and inherited state."""

    name: str = ""
    parent: "_Element | None" = None
    cue: str | None = None
    word_kind: str = "loose words"
    words: int = 0
    has_title: bool = False
    has_paragraph: bool = False
    landmarks: frozenset[str] = frozenset()


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, decoding character references and skipping comments, scripts and styles."""
    elements, tokens = _parse(page)
    _resolve_cues(elements)
    zones = _map_landmark_zones(elements)
    return [
        Token(kind, element.cue or zones[element.landmarks], text, num_words)
        for kind, element, text, num_words in tokens
    ]


def _parse(page: str) -> tuple[list[_Element], list[tuple[str, _Element, str, int]]]:
    """Return all elements in document order, and each token's kind, enclosing element, text and word count."""
    elements = [_Element()]
    tokens = []
    open_tag_counts = Counter()
    position = 0
    stack = elements[:]

    def add_text(raw: str) -> None:
        top, text = stack[-1], _decode_entities(raw)
        tokens.append((top.word_kind, top, text, len(text.split())))
        top.words += tokens[-1][-1] * (top.word_kind != "link words")

    def close_element(name: str) -> None:
        closed = None
        while closed != name:
            closed = stack.pop().name
            open_tag_counts[closed] -= 1

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            add_text(page[position : match.start()])
        position, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if match["closes"]:
            if open_tag_counts[name]:
                close_element(name)
        elif name in BLOCK_TAGS and open_tag_counts["p"]:
            close_element("p")
        elif name == stack[-1].name and name in ("a", "dd", "dt", "li", "td", "th"):
            close_element(name)
        kind = (
            "div"
            if name in _LANDMARK_TAGS
            else (
                name
                if name in BLOCK_TAGS or name in _VOID_TAGS or name == "a"
                else "inline"
            )
        )
        tokens.append((kind, stack[-1], "", 0))
        if not (
            match["closes"]
            or name in _VOID_TAGS
            or name not in BLOCK_TAGS
            and match["attributes"].endswith("/")
        ):
            stack.append(_open_element(stack[-1], name, match["attributes"]))
            elements.append(stack[-1])
            open_tag_counts[name] += 1
    if position < len(page):
        add_text(page[position:])
    return elements, tokens


def _open_element(parent: _Element, name: str, attributes: str) -> _Element:
    word_kind = parent.word_kind
    if name == "a":
        word_kind = "link words"
    elif word_kind != "link words" and (name in ("p", "pre") or name in _HEADING_TAGS):
        word_kind = "heading words" if name in _HEADING_TAGS else "paragraph words"
    # On headings and inline elements in body text, class names and ids indicate topic or style, not boilerplate.
    is_container = name not in _HEADING_TAGS and (
        name in BLOCK_TAGS or word_kind == "loose words"
    )
    cue = (
        _detect_boilerplate_cue(attributes, is_container)
        if attributes and name not in ("html", "body", "main")
        else None
    )
    cue = "furniture" if name in _BOILERPLATE_TAGS else cue
    return _Element(
        name, parent, cue, word_kind, has_title=name == "h1", has_paragraph=name == "p"
    )


def _detect_boilerplate_cue(attributes: str, check_names: bool) -> str | None:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    style = "".join(values.get("style", "").lower().split())
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return "furniture"
    names = (
        " ".join(
            values.get(attribute, "") for attribute in ("class", "id", "role")
        ).split()
        if check_names
        else []
    )
    split_names = (
        re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        for name in names
        if not _MODIFIER_PREFIX.match(name)
    )
    matches = [
        keywords
        for keywords in (set(map(str.lower, parts)) for parts in split_names)
        if keywords & _BOILERPLATE_NAMES
    ]
    if any(keywords - _BOILERPLATE_NAMES <= _NEUTRAL_NAMES for keywords in matches):
        return "furniture"
    return "hinted" if matches else None


def _resolve_cues(elements: list[_Element]) -> None:
    """Clear boilerplate cues that an element's content contradicts, and propagate the rest to its descendants.

    An element containing the title and most of the text is a wrapper regardless of its name, as is a form containing
    most of the text. An element containing the title inside an article is that article's own header.
    """
    total_words = sum(element.words for element in elements)
    for element in elements[1:]:
        element.landmarks = element.parent.landmarks | {element.name} & {
            "article",
            "main",
        }
    for element in reversed(elements[1:]):
        parent = element.parent
        has_most_words = 2 * element.words > total_words
        is_wrapper = has_most_words and (
            element.has_title or element.name == "form" or element.cue == "hinted"
        )
        if (
            is_wrapper
            or element.has_title
            and (element.has_paragraph and element.name == "form" or parent.landmarks)
        ):
            element.cue = None
        if element.cue != "furniture":
            parent.words += element.words
            parent.has_title |= element.has_title
            parent.has_paragraph |= element.has_paragraph
    for element in elements[1:]:
        inherited = element.parent.cue if element.name != "main" else None
        element.cue = (
            "furniture" if inherited == "furniture" else element.cue or inherited
        )
        if element.cue == "hinted" and (
            element.has_title or "article" in element.parent.landmarks and not inherited
        ):
            element.cue = None


def _map_landmark_zones(elements: list[_Element]) -> dict[frozenset[str], str]:
    """Map each set of enclosing landmarks to the zone used for text without a boilerplate cue."""
    landmark_sets = {element.landmarks for element in elements}
    teasers = set()
    for name in ("article", "main"):
        candidates = [
            el
            for el in elements
            if el.name == name and not el.cue and name not in el.parent.landmarks
        ]
        num_words = sum(el.words for el in candidates)
        if num_words and (
            num_words >= _MIN_LANDMARK_SHARE * elements[0].words
            or any(el.has_title for el in candidates)
        ):
            return {
                tags: "inside" if name in tags and not tags & teasers else "outside"
                for tags in landmark_sets
            }
        teasers.add(name)
    return {tags: "outside" if tags else "unmarked" for tags in landmark_sets}


def _decode_entities(raw: str) -> str:
    # Python refuses to parse integers with thousands of digits, and they are not valid code points anyway.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw))
        if "&" in raw
        else raw
    )
