"""Test main text extraction on synthetic pages that the decision tree was not trained on."""

import pytest

from pregame.llm.html_blocks import TEXT_FEATURES, extract_block_features
from pregame.llm.html_examples import generate_example_pages
from pregame.llm.html_extraction import Split, extract_main_text, train_block_tree
from pregame.sources.tables import create_local_df
from tests.llm.corpus import sort_rows, generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 35)
OTHER = generate_prose(3, 200)
ARTICLE = f"<h1>A title</h1><p>{FIRST}</p><h2>Next</h2><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title\n{FIRST}\nNext\nYes.\n{SECOND}"
LINKS = "<ul>" + '<li><a href="/x">Some page</a>' * 5 + "</ul>"


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def extract_texts(spark, tree, sources):
    pages = create_local_df(
        spark,
        [(page_id, "u", source) for page_id, source in enumerate(sources)],
        PAGES_SCHEMA,
    )
    return [
        row.text for row in extract_main_text(pages, tree).orderBy("page_id").collect()
    ]


def test_extracts_article_from_common_layouts(spark, tree):
    comments = f'<div><a href="/u">Ann</a><p>{generate_prose(4, 20)}</p></div>' * 3
    sources = [
        ARTICLE,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE}</article><aside><p>{OTHER}</aside>",
        f'<main><article>{ARTICLE}<div id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</div></article></main>',
        f'<form><div class="has-sidebar"><div>{ARTICLE}</div><div class="sideBar"><p>{OTHER}</p></div></div></form>',
        f"<div>{LINKS}</div><div><p>We use cookies.</p></div><div><div>{ARTICLE}</div><div>{comments}</div></div>",
        f"<div><div>{ARTICLE}</div><div><p>{OTHER}</p><p>{OTHER}</p></div></div>",
        f"<article>{ARTICLE}<h3>3 Comments</h3>{comments}</article>",
        f"<table><tr><td>{LINKS}<td>{ARTICLE}</table><div>Copyright by somebody</div>",
        f'<article>{ARTICLE}<div class="ad">{OTHER}</div><p style="display: none">{OTHER}</p>{LINKS}</article>',
        "<article>"
        + ARTICLE.replace("<h1>A title</h1>", "<header><h1>A title</h1></header>")
        + "</article>",
    ]
    assert extract_texts(spark, tree, sources) == [ARTICLE_TEXT] * len(sources)


@pytest.mark.parametrize(
    "frame", ["{}", f"<nav>{LINKS}</nav>{{}}<footer>Copyright by somebody</footer>"]
)
def test_preserves_content_in_markup_resembling_boilerplate(spark, tree, frame):
    def wrap_in_divs(markup):
        return f"<div><div><div>{markup}</div></div></div>"

    intro = f"<h1>A title</h1><p>{FIRST}</p>"
    second = f"<p>{SECOND}</p>"
    third = f"<p>{OTHER}</p>"
    cases = {
        f"<article>{intro}<section id=side-effects>{second}</section><div id=social-security>{third}": [
            SECOND,
            OTHER,
        ],
        f'<div class="post category-social">{intro.replace("h1", "h2")}{second}</div><footer>{third}': [
            SECOND
        ],
        f"<article>{intro}<h2>Comments</h2>{second}<h2>Strings</h2>{third}": [
            "Comments",
            SECOND,
            "Strings",
            OTHER,
        ],
        f'<article>{intro}<section id="discussion"><h2>Discussion</h2>{second}</section>': [
            "Discussion",
            SECOND,
        ],
        f"<main>{wrap_in_divs('<h1>A title</h1>')}{wrap_in_divs(f'<p>{FIRST}</p>')}{wrap_in_divs(second)}</main>": [
            SECOND
        ],
        f'<article><h1><a href="/">A title</a></h1><p>{FIRST}<p>See <a href="/">the whole long report</a>.{second}': [
            "See the whole long report.",
            SECOND,
        ],
    }
    actual = extract_texts(
        spark, tree, [frame.format(f"{source}</article>") for source in cases]
    )
    assert actual == [
        "\n".join(["A title", FIRST, *remaining_lines])
        for remaining_lines in cases.values()
    ]


def test_removes_boilerplate_notices_without_semantic_markup(spark, tree):
    cookie_notice = "<div>We use cookies to improve this site.</div>"
    footer = "<div>Copyright by somebody</div>"
    sources = [
        f"<body>{cookie_notice}{ARTICLE}{footer}</body>",
        f"<body>{LINKS}{ARTICLE}{footer}{cookie_notice}</body>",
    ]
    assert extract_texts(spark, tree, sources) == [ARTICLE_TEXT] * 2


def with_zeroed_features(tree, features):
    """Return the decision tree pruned as if `features` were always 0."""
    if isinstance(tree, bool):
        return tree
    low = with_zeroed_features(tree.low, features)
    high = with_zeroed_features(tree.high, features)
    return (
        low
        if tree.feature in features
        else Split(tree.feature, tree.threshold, low, high)
    )


@pytest.mark.parametrize(
    "features",
    [["words"], ["link_density"], TEXT_FEATURES[2:]],
    ids=["words", "links", "around"],
)
def test_unstructured_pages_require_word_link_and_context_features(
    spark, tree, features
):
    lines = [FIRST, SECOND, "Yes.", SECOND, OTHER]
    article = "".join(f"<div>{line}</div>" for line in lines)
    link = '<div><a href="/x">Some page</a></div>'
    sources = [
        article,
        f"<div>We use cookies.</div>{link * 3}{article}{link * 3}<div>Copyright by somebody</div>",
    ]
    assert extract_texts(spark, tree, sources) == ["\n".join(lines)] * 2
    assert (
        extract_texts(spark, with_zeroed_features(tree, features), sources)
        != ["\n".join(lines)] * 2
    )


def test_held_out_precision_and_recall(spark, tree):
    sources, texts = zip(
        *generate_example_pages(spark, range(10_000, 10_400)).collect()
    )
    pairs = [
        (set(text.split()), set(actual.split()))
        for text, actual in zip(texts, extract_texts(spark, tree, sources))
    ]
    true_positives = sum(len(expected & actual) for expected, actual in pairs)
    assert true_positives > 0.95 * sum(len(expected) for expected, _ in pairs)
    assert true_positives > 0.95 * sum(len(actual) for _, actual in pairs)


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        (
            "<P>a &amp;amp; &lt;b&gt;&nbsp;\n &#233;&#x1F600;<b>c</b>d<p>1 < 2<br>e",
            ["a &amp; <b> é😀cd", "1 < 2", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '</div><p title="1 > 0">a<svg/><img alt=it\'s>b<select><option>c</select><div class="',
            ["ab"],
        ),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
        (
            'a <span hidden>x<span>y</span>z</span>b <a class="ad" href=/x>Buy</a>c<img hidden>d',
            ["a b cd"],
        ),
        (
            '<p>a<i aria-hidden="true">x<p>b<video>No player.</video> <picture><source><img></picture>c',
            ["a", "b c"],
        ),
        (
            '<p data-tip="<b>x</b>" id="1">a<p title="open>b<p class="c">d',
            ["a", "b", "d"],
        ),
    ],
    ids=[
        "references",
        "hidden",
        "broken",
        "overlong reference",
        "muted",
        "unclosed and media",
        "quoted markup",
    ],
)
def test_splits_html_into_text_blocks(source, texts):
    assert extract_block_features(source)[0] == texts


def test_handles_long_pages_deep_nesting_and_unclosed_tags(spark, tree):
    sources = [
        f"<p>{FIRST}" * 5000,
        "<div>" * 50_000 + f"<p>{FIRST}",
        "<a " * 100_000,
        "<script " * 100_000,
    ]
    assert extract_texts(spark, tree, sources) == [
        "\n".join([FIRST] * 5000),
        FIRST,
        "",
        "",
    ]


def test_handles_edge_case_rows(spark, tree):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<article><p>é😀"),
        (2, "u", "<article><p>é😀"),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA), "text", "blocks", "n_chars"
    )
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "é😀", 2),
        (2, "u", "é😀", 2),
    ]
    assert sort_rows(extract_main_text(pages, tree).collect()) == sort_rows(expected)
    assert extract_main_text(pages.limit(0), tree).isEmpty()


def test_tree_fits_training_labels(spark):
    labeled_pages = create_local_df(
        spark,
        [("<p>a<p>b c d<p>e<p>f g h", "a\ne"), (None, None)],
        "html string, text string",
    )
    assert train_block_tree(labeled_pages) == Split("words", 2.0, True, False)
    assert train_block_tree(labeled_pages.limit(0)) is True
