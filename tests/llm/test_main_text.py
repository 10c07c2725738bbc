import pytest

from meterlake.llm.main_text import extract_main_text
from tests.llm.corpus import random_text, with_conflicting_columns

# All pages, including the malformed ones, are synthetic test data.
A, B, C, OTHER = (" ".join(random_text(seed, 60).split()) for seed in range(4))
MENU = "<ul>" + '<li><a href="/x">Some section</a>' * 6 + "</ul>"

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "bare text": ("just  this", "just this"),
    "all furniture": (
        f"<title>T</title><nav>{MENU}</nav><footer>{OTHER}</footer>{MENU}",
        "",
    ),
    "references and inline tags": (
        "<p> a&amp;lt;\n<b>b</b>c&nbsp;&#233;&#x1F600;<br>1 < 2 &lt;p&gt;</p>",
        "a&lt; bc é😀 1 < 2 <p>",
    ),
    "marked article": (
        f'<script>var t="</p>{OTHER}";</script><style>p{{}}</style><header><h1>Site</h1></header>'
        f'<!-- {OTHER} --><div class="ad">{OTHER}</div><article><header><h1>Title</h1>'
        f"<span>By someone</span></header><p><b>Hi.<br><p>{A}<aside>{OTHER}</aside><p>A.<p>B.<p>C."
        f'<p class="notice">{OTHER}<p><a href="x">Link.</a></p>{MENU}<ul><li>one<li>two</ul>'
        f'<section id="userComments"><article>{OTHER}</article></section></article>'
        f"<form>{OTHER}</form><div hidden>{OTHER}</div><div>{OTHER}</div>",
        f"Title Hi. {A} A. B. C. Link. one two",
    ),
    "short article beside long furniture": (
        f"<div class=x>{OTHER}</div><article><h1>T</h1><p>Ok.</article><footer>{OTHER}",
        "T Ok.",
    ),
    "no markings at all": (
        f"<div class=a>Site name</div><div class=b>{MENU}</div><div class=c>We use biscuits.</div>"
        f"<div class=d><h2>Title</h2><p>{A}<p>Short.<div class=e><img src=x></div><p>{B}<p>{C}<p>End."
        f"</div><div class=f>{MENU}</div><div class=g>{OTHER}</div><div class=h>Imprint</div>",
        f"Title {A} Short. {B} {C} End.",
    ),
    "paragraphs in boxes": (
        f"<div class=t><h1>Title</h1></div><div class=p><p>{A}</div><div class=p><p>Mid.</div>"
        f"<div class=p><p>{B}</div><div class=z>Imprint</div>",
        f"Title {A} Mid. {B}",
    ),
    "containers without names": (
        f"<div>We use biscuits.</div><div>{MENU}</div><div><h1>Title</h1><p>{A}<p>Short.</div>"
        f"<div>Buy now</div><div><p>{B}<p>{C}</div><div>{OTHER[:120]}</div>",
        f"Title {A} Short. {B} {C}",
    ),
    "a nameless container for each paragraph": (
        f"<div>{A}</div><div>Mid.</div><div><p>{B}<p>Two.</div><div>{C}</div>",
        f"{A} Mid. {B} Two. {C}",
    ),
    "containers that differ by id": (
        f"<div id=top><p>Site<p>Motto</div><div id=part1><p>{A}<p>{B}</div><div id=part2>End.</div>"
        "<div id=bottom><p>Imprint<p>Terms</div>",
        f"{A} {B} End.",
    ),
    "comments known by their heading": (
        f"<div class=a><h1>Title</h1><p>{A}<h2>Comments</h2><p>{B}</div>"
        "<div class=b><h3>12 Comments</h3>" + f"<div class=c><p>{OTHER}</div>" * 12,
        f"Title {A} Comments {B}",
    ),
    "comments heading ahead of the article": (
        f"<div class=a>{OTHER}</div><div class=b><h3>Comments</h3></div><div class=c><h1>Title</h1><p>{A}",
        f"Title {A}",
    ),
    "table layout": (
        f"<table><tr><td class=l>{MENU}<td class=m>{A}<p>{B}<td class=r>Buy now</table>",
        f"{A} {B}",
    ),
    "wrapped in furniture": (
        f'<body class="comments-open"><form><div class="sidebar-layout"><h1>Title</h1><p>{A}'
        f'<p class="has-ads">{B}<div class="sidebar">{OTHER}</div></div></form>',
        f"Title {A} {B}",
    ),
    "broken": (
        f"</div></b><![bad]><article><p>{A}</i><p title='a>b'>{B}<script>{OTHER}",
        f"{A} {B}",
    ),
    "very long": ("<article>" + f"<div><p>{A}" * 5000, " ".join([A] * 5000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html) for name, (html, _) in PAGES.items()] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, html string")
    )
    return pages_df.select("text", extract_main_text()).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_each_page_copy(extracted, name):
    assert [text for page_name, text in extracted if page_name == name] == [
        PAGES[name][1]
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        spark.createDataFrame([], "html string").select(extract_main_text()).collect()
        == []
    )
