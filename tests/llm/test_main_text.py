"""Tests for extracting the full article text without boilerplate. All pages are synthetic."""

from collections import Counter

import pytest

from ledgerferry.llm.main_text import extract_main_text
from ledgerferry.runtime import literal_frame
from tests.llm.corpora import get_executed_plan, with_conflicting_columns

FIRST_PARAGRAPH = (
    "The river rose in the night, and by morning it was at the door of the mill. " * 3
    + "One."
)
SECOND_PARAGRAPH = (
    "It is not known when the water will go down, but they are hopeful for now. " * 3
    + "Two."
)
COMMENT_TEXT = (
    "I have been to the mill and it is not as nice as they say in this article. " * 3
)
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"
HEADER_BOILERPLATE = f"""<header><h1>The Daily Site</h1>{NAV_LINKS}</header><nav>{NAV_LINKS}</nav>
    <div id=cookieNotice><p>{COMMENT_TEXT}</div><aside><p>{COMMENT_TEXT}</p></aside>
    <form><label>Your name</label><input name=n><button>Send</button></form>"""
FOOTER_BOILERPLATE = f"""<section class="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT * 5}</p></article>
    </section><footer><p>&copy; The site. {COMMENT_TEXT}</footer>"""

PAGES = {
    "marked article among furniture": (
        f"{HEADER_BOILERPLATE}<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Oh.<p>{SECOND_PARAGRAPH}<p>End.</article>{FOOTER_BOILERPLATE}",
        f"Flood {FIRST_PARAGRAPH} Oh. {SECOND_PARAGRAPH} End.",
    ),
    "unmarked article among furniture": (
        f"{HEADER_BOILERPLATE}<div><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>Oh.<p>{SECOND_PARAGRAPH}<p>End.</div>{FOOTER_BOILERPLATE}",
        f"Flood {FIRST_PARAGRAPH} Oh. {SECOND_PARAGRAPH} End.",
    ),
    "short blocks take their neighbours' label on a page without any marks": (
        f"""<div>Welcome</div>{NAV_LINKS}<div>Buy now</div><div><div>{FIRST_PARAGRAPH}</div><div>Oh.</div>
        <div>{SECOND_PARAGRAPH}</div></div><div>Follow us</div>{NAV_LINKS}<div>2025</div>""",
        f"{FIRST_PARAGRAPH} Oh. {SECOND_PARAGRAPH}",
    ),
    "a long list of keywords has no stop words": (
        f"<div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>{NAV_LINKS}<div>{'cheap flights hotels ' * 20}</div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "adverts, links and the footer inside an article": (
        f"""<article><header><h1><a href=/x>Flood</a></h1><p>By someone</header><p>Ah.
        <div class=ad-slot>Buy</div><p>Oh.<div class=ad>Buy</div><p>{FIRST_PARAGRAPH}<h3>See also</h3>{NAV_LINKS}
        <footer>Filed under rivers</footer></article>""",
        f"Flood Ah. Oh. {FIRST_PARAGRAPH}",
    ),
    "prose around a marked article": (
        f"<div>{COMMENT_TEXT}</div><h1>Flood</h1><main><p>{FIRST_PARAGRAPH}<p>a | b | c</main><div>{COMMENT_TEXT}",
        f"Flood {FIRST_PARAGRAPH} a | b | c",
    ),
    "unmarked prose beside the headline's container": (
        f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div><p>{COMMENT_TEXT}</div>",
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "comments that only their heading gives away": (
        f"<main><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div><h3>3 Comments</h3><p>{COMMENT_TEXT * 9}</div></main>",
        f"Flood {FIRST_PARAGRAPH}",
    ),
    "wrappers that only sound like furniture": (
        f"""<body class=sidebar-left><form><div class="page sidebar-layout"><h1>Flood</h1>
        <p>{FIRST_PARAGRAPH}<h2 id=comments-by-the-mayor>Mayor</h2><p>{SECOND_PARAGRAPH}
        <div class=sidebar>{COMMENT_TEXT}</div></div></form>""",
        f"Flood {FIRST_PARAGRAPH} Mayor {SECOND_PARAGRAPH}",
    ),
    "scripts, styles, comments and hidden text": (
        """<head><title>T</title><style>p{}</style><script>var t = "</p><p>no";</script></head>
        <article><p>vis<script>no</script>ible<!-- <p>no --><span hidden>no</span>
        <p style="display: none">no</p><noscript><p>no</p></noscript><svg><text>no</text></svg>""",
        "visible",
    ),
    "references, white space and inline markup": (
        "<article><p> a&amp;b &lt;p&gt;\n\t&eacute;&#x1F600; &amp;amp; <b>bo</b>ld<br>x&nbsp;y",
        "a&b <p> é😀 &amp; bold x y",
    ),
    "links inside prose": (
        f"<article><p>{FIRST_PARAGRAPH} <a href=/x>More</a>.</article>",
        f"{FIRST_PARAGRAPH} More.",
    ),
    "broken markup": (
        "</div></p><![odd[ x ]]><ARTICLE><P><b>one < two<p>three</i></b><p>four</article><a hre",
        "one < two three four",
    ),
    "an anchor that is no link and never ends": (
        f"<a name=top><p>{FIRST_PARAGRAPH}",
        FIRST_PARAGRAPH,
    ),
    "endless references": (
        f"\ufeff<main>&#{'0' * 5_000}65; &#{'9' * 5_000};",
        "A \ufffd",
    ),
    "tags that never end": ("<main>one &amp two" + " <a" * 50_000, "one & two"),
    "a page that is cut off": ("<main>one <!-- <p>two", "one"),
    "deep nesting": ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "many blocks": ("<article>" + "<p>x" * 30_000, " ".join("x" * 30_000)),
    "plain text": (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "only furniture": (HEADER_BOILERPLATE, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


def make_pages_df(spark, rows):
    return literal_frame(spark, rows, "url string, html string")


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    rows = [(name, html) for name, (html, _) in PAGES.items()]
    return dict(extract_main_text(make_pages_df(spark, rows)).collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_preserves_duplicate_rows_and_extra_columns_without_shuffle(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(
            spark, [(None, FIRST_PARAGRAPH), (None, FIRST_PARAGRAPH), ("u", None)]
        )
    )
    result = extract_main_text(pages_df.withColumnRenamed("row", "text"))
    assert Counter((row.url, row.text, row.size) for row in result.collect()) == {
        (None, FIRST_PARAGRAPH, "size"): 2,
        ("u", "", "size"): 1,
    }
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
