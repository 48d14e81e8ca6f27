"""Split a web page into flat text blocks and compute features for each block and its neighbours."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

TEXT_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)
# Features derived from the markup. These are only classifier inputs; none filters out a block by itself.
MARKUP_FEATURES = (
    "is_paragraph",
    "previous_is_paragraph",
    "next_is_paragraph",
    "is_heading",
    "tag_share",
    "in_article",
    "furniture_hint",
    "comments_hint",
    "side_of_title",
    "levels_from_title",
    "nesting",
    "group_size",
)
FEATURES = (*TEXT_FEATURES, *MARKUP_FEATURES)

_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|noscript|template|select|datalist|svg|iframe|button|video|audio|canvas|object"
# A quoted string containing markup must end like an attribute value, so an unclosed quote cannot consume later tags.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+'|(?:"[^"]*+"|'[^']*+')(?=\s*+/?>|\s++[\w-]++=))|=)*+"""
_MARKUP_RE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTES_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_ID_RE = re.compile(r"""\sid\s*=\s*["']?([^\s"']+)""", re.IGNORECASE)
_NAME_WORDS_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_RE = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none|aria-hidden\s*=\s*.?true""",
    re.IGNORECASE,
)
# A number this long is not a valid code point, and Python rejects very long integer strings.
_OVERLONG_CHARREF_RE = re.compile("&#[0-9]{20,};?")

# HTML tag categories.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup svg time tt u var wbr acronym nobr output picture rp rt ruby source".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd blockquote pre td th caption figcaption summary article".split()
)
_NON_CONTAINER_TAGS = _PARAGRAPH_TAGS - {"article"} | frozenset(
    "ul ol dl table thead tbody tfoot tr figure section".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog address".split()
)

# Tokens in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Tokens that indicate neither boilerplate nor main text.
_NEUTRAL_WORDS = frozenset(
    "area articles bar block body bottom box buttons col column container form global icons inline inner item js left "
    "links list main outer page panel posts primary right secondary section site slot text top unit wrap "
    "wrapper".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_RE = re.compile(
    r"[\d\W]*(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)"
    r"|kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)
# Strength of a boilerplate or comment section hint.
_NONE, _WEAK, _STRONG = range(3)
# The title's container is the smallest element that also contains this many of the words after the title.
_OPENING_WORDS = 25
_LARGE_GROUP = 4


@dataclass(eq=False)
class _Element:
    """A block-level element spanning the block indices from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: _Element | None
    first: int
    attributes: str = ""
    invisible: bool = False
    end: int | None = None
    words: int = 0
    hint: int = _NONE
    article: _Element | None = None
    levels: int | None = None
    nesting: int = 0
    group_size: int = 0

    @property
    def is_wrapped(self) -> bool:
        """Whether the parent spans exactly the same blocks as this element."""
        return self.parent is not None and (self.first, self.end) == (
            self.parent.first,
            self.parent.end,
        )


@dataclass
class _Page:
    """A parsed page: its elements, plus each block's text, word count, linked word count and owning element."""

    texts: list[str] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    owners: list[_Element] = field(default_factory=list)
    elements: list[_Element] = field(default_factory=lambda: [_Element("", None, 0)])


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORDS_RE.findall(name)))


def _extract_name_tokens(attributes: str) -> list[frozenset[str]]:
    """Return a token set for each of an element's class names, ids and roles."""
    return (
        list(
            map(
                _tokenize_name,
                " ".join(_NAME_ATTRIBUTES_RE.findall(attributes)).split(),
            )
        )
        if attributes
        else []
    )


def _is_hidden_or_ad(attributes: str) -> bool:
    """Return whether an inline element is hidden or an ad, and should be excluded from the surrounding text."""
    return bool(_INVISIBLE_RE.search(attributes)) or any(
        tokens & _ADVERT_WORDS for tokens in _extract_name_tokens(attributes)
    )


def _parse_page(source: str) -> _Page:
    page = _Page()
    text_parts = []
    link_parts = []
    in_link = False
    current, open_tag_counts = page.elements[0], Counter()
    skip_tag, skip_depth = None, 0

    def flush_block() -> None:
        if not current.invisible and (words := "".join(text_parts).split()):
            page.texts.append(" ".join(words))
            page.words.append(len(words))
            page.linked.append(min(len(words), len(" ".join(link_parts).split())))
            page.owners.append(current)
        text_parts.clear()
        link_parts.clear()

    def close_element(tag: str) -> _Element:
        element = current
        while True:
            element.end = len(page.texts)
            open_tag_counts[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    tokens = (
        _MARKUP_RE.split(_OVERLONG_CHARREF_RE.sub("�", source))
        + [None] * _MARKUP_RE.groups
    )
    for text, _, closing_slash, tag, attributes in zip(
        *[iter(tokens)] * (_MARKUP_RE.groups + 1)
    ):
        if text and not skip_depth:
            text_parts.append(html.unescape(text))
            if in_link:
                link_parts.append(text_parts[-1])
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        if not tag:
            continue
        is_opening = (
            not closing_slash and tag not in _VOID_TAGS and not attributes.endswith("/")
        )
        if tag in _INLINE_TAGS:
            if skip_depth:
                skip_depth += (tag == skip_tag) * (is_opening - bool(closing_slash))
            elif is_opening and _is_hidden_or_ad(attributes):
                skip_tag, skip_depth = tag, 1
            continue
        flush_block()
        skip_depth = 0
        if closing_slash and open_tag_counts[tag]:
            current, in_link = close_element(tag), in_link and tag not in (
                "p",
                "li",
                "td",
            )
        elif is_opening:
            if current.tag in ("p", "head") or (
                current.tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                current = close_element(current.tag)
            # Some pages hide their whole body until a script has run.
            invisible = bool(
                attributes
                and tag not in ("html", "body")
                and _INVISIBLE_RE.search(attributes)
            )
            current = _Element(
                tag,
                current,
                len(page.texts),
                attributes,
                current.invisible or invisible,
            )
            open_tag_counts[tag] += 1
            page.elements.append(current)
    flush_block()
    close_element("")
    return page


def _score_boilerplate_hint(
    element: _Element, page: _Page, title_ancestors: set[_Element]
) -> int:
    """Score an element's tag and names as boilerplate. `title_ancestors` holds each `h1` or `main` and its ancestors."""
    name_tokens = _extract_name_tokens(element.attributes)
    markers = [
        tokens - _NEUTRAL_WORDS for tokens in name_tokens if tokens & _BOILERPLATE_WORDS
    ]
    if element.tag in _BOILERPLATE_TAGS:
        markers.append({element.tag})
    if (
        not markers
        or element.tag in ("html", "body", "main")
        or (element.tag == "article" and element in title_ancestors)
    ):
        return _NONE
    # Forms, and elements with names such as "has-sidebar", may wrap a whole page.
    wrapper_threshold = (
        0.5 if element in title_ancestors else 1 if title_ancestors else 0.9
    )
    if (
        element.tag not in _BOILERPLATE_TAGS - {"form"}
        and element.words > wrapper_threshold * page.elements[0].words
    ):
        return _NONE
    # An article has its own headers, and a section's id often just repeats its heading.
    exempt = (
        [{"header"}]
        if element.parent.article
        or any(tokens & _ARTICLE_WORDS for tokens in name_tokens)
        else []
    )
    if (id_match := _ID_RE.search(element.attributes)) and page.owners[
        element.first
    ].tag in _HEADING_TAGS:
        exempt += {_tokenize_name(id_match[1])} & {
            _tokenize_name(page.texts[element.first])
        }
    # A name that also has non-boilerplate tokens, such as "side-effects", is ambiguous.
    return (
        _STRONG
        if any(
            marker <= _BOILERPLATE_WORDS | _BOILERPLATE_TAGS and marker not in exempt
            for marker in markers
        )
        else _WEAK
    )


def _propagate_hints(page: _Page) -> None:
    """Propagate each element's boilerplate hint and enclosing `article` or `main` to its descendants."""
    title_ancestors = set()
    for owner, n_words, n_linked in zip(page.owners, page.words, page.linked):
        owner.words += n_words - n_linked
    for element in reversed(page.elements[1:]):
        element.parent.words += element.words
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.update((element, element.parent))
    for element in page.elements[1:]:
        if element.end > element.first:
            element.hint = max(
                element.parent.hint,
                _score_boilerplate_hint(element, page, title_ancestors),
            )
            element.article = (
                element
                if element.tag in ("article", "main")
                else element.parent.article
            )


def _find_title_and_container(
    page: _Page, content_word_counts: list[int]
) -> tuple[int | None, _Element]:
    """Return the block index of the `h1` directly followed by the most content words, and its article or container."""
    candidates = [
        idx
        for idx, owner in enumerate(page.owners)
        if owner.tag == "h1" and owner.hint < _STRONG
    ]
    if not candidates:
        return None, page.elements[0]
    section_ends = dict(zip(candidates, [*candidates[1:], len(content_word_counts)]))
    title_idx = max(
        candidates,
        key=lambda idx: sum(
            content_word_counts[idx + 1 : min(idx + 6, section_ends[idx])]
        ),
    )
    container = page.owners[title_idx]
    if container.article and container.article.tag == "article":
        return title_idx, container.article
    cumulative_counts = enumerate(
        accumulate(content_word_counts[title_idx + 1 :]), title_idx + 1
    )
    last_idx = next(
        (idx for idx, n_words in cumulative_counts if n_words >= _OPENING_WORDS),
        title_idx + 1,
    )
    while container.parent and container.end <= last_idx:
        container = container.parent
    return title_idx, container


def _annotate_tree_distances(page: _Page, container: _Element) -> None:
    """Set each element's `levels` (from `container` up to their lowest common ancestor) and `nesting` (depth below it).

    Elements that only wrap another element, or contain a single block, are not counted.
    """
    levels = 0
    while container:
        container.levels, container, levels = (
            levels,
            container.parent,
            levels + (not container.is_wrapped),
        )
    for element in page.elements[1:]:
        if element.levels is None:
            is_container = (
                element.end - element.first > 1
                and element.tag not in _NON_CONTAINER_TAGS
            )
            element.levels = element.parent.levels
            element.nesting = element.parent.nesting + (
                is_container and not element.is_wrapped
            )
            element.group_size = (
                element.end - element.first
                if is_container
                else element.parent.group_size
            )


def _comment_section_hints(page: _Page) -> list[int]:
    """Return a comment section hint for each block. A one-word heading is only a weak hint if more sections follow."""
    last_idx_by_tag = {
        elem.tag: idx
        for idx, elem in enumerate(page.owners)
        if not elem.levels and elem.hint < _STRONG
    }
    hints = []
    hint = _NONE
    heading_tag = ""
    section_end = 0
    for idx, (text, owner) in enumerate(zip(page.texts, page.owners)):
        if idx >= section_end or (
            owner.tag in _HEADING_TAGS and owner.tag <= heading_tag
        ):
            hint = _NONE
        if (
            not hint
            and owner.tag in _HEADING_TAGS
            and owner.tag != "h1"
            and _COMMENTS_HEADING_RE.fullmatch(text)
        ):
            heading_tag = owner.tag
            hint = (
                _WEAK
                if text.isalpha() and last_idx_by_tag.get(owner.tag, 0) > idx
                else _STRONG
            )
            while owner.parent and owner.end <= idx + 1:
                owner = owner.parent
            section_end = owner.end
        hints.append(hint)
    return hints


def extract_block_features(source: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and `FEATURES` of each block of a page, in document order.

    Blocks are split at every non-inline tag. Character references are decoded and whitespace is collapsed.
    Scripts, styles, HTML comments, form controls, media, hidden elements and inline ads are skipped.
    Unclosed elements are closed with their parents.

    `tag_share` is the fraction of unlinked words in the title's container that have the same tag as the block.
    `side_of_title` is -1 before the title, 0 for the title and 1 otherwise. Without a title, `levels_from_title` is -1.
    `group_size` is the capped block count of the nearest container; a comment often shares one with its author line.
    """
    page = _parse_page(source)
    _propagate_hints(page)
    blocks = zip(page.owners, page.words, page.linked)
    content_word_counts = [
        (n_words - n_linked) * (owner.hint < _STRONG)
        for owner, n_words, n_linked in blocks
    ]
    title_idx, container = _find_title_and_container(page, content_word_counts)
    _annotate_tree_distances(page, container)
    word_counts_by_tag = Counter()
    for owner, n_words in zip(
        page.owners[container.first : container.end],
        content_word_counts[container.first :],
    ):
        word_counts_by_tag[owner.tag] += n_words
    n_content_words = max(word_counts_by_tag.total(), 1)
    text_features = [
        (0, 0.0),
        *(
            (n_words, n_linked / n_words)
            for n_words, n_linked in zip(page.words, page.linked)
        ),
        (0, 0.0),
    ]
    is_paragraph = [
        True,
        *(owner.tag in _PARAGRAPH_TAGS for owner in page.owners),
        True,
    ]
    features = [
        (
            *text_features[idx + 1],
            *text_features[idx],
            *text_features[idx + 2],
            is_paragraph[idx + 1],
            is_paragraph[idx],
            is_paragraph[idx + 2],
            owner.tag in _HEADING_TAGS,
            round(word_counts_by_tag[owner.tag] / n_content_words, 1),
            owner.article is not None
            and (title_idx is None or owner.article is page.owners[title_idx].article),
            owner.hint,
            comments_hint,
            1 if title_idx is None else (idx > title_idx) - (idx < title_idx),
            -1 if title_idx is None else owner.levels,
            owner.nesting,
            min(owner.group_size or len(content_word_counts), _LARGE_GROUP),
        )
        for idx, (owner, comments_hint) in enumerate(
            zip(page.owners, _comment_section_hints(page))
        )
    ]
    return page.texts, features
