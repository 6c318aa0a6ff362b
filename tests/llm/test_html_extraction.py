import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlink.llm import queries
from firmlink.llm.html_extraction import (
    ExtractionConfig,
    extract_main_text,
    with_main_text,
)
from firmlink.scratch import create_small_df
from tests.llm.corpora import generate_text, read_table_rows

FIRST, SECOND, THIRD, OTHER, REMARK = (
    generate_text(seed, num_words)
    for seed, num_words in enumerate((60, 45, 30, 25, 90))
)
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
TEXT = f"{FIRST}\nShort.\n{SECOND}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(6))
    + "</ul>"
)
# Synthetic pages, some deliberately malformed, each paired with its expected main text.
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain text": ("just  a\nnote", "just a note"),
    "only furniture": (
        f"<nav>{LINKS}</nav><article></article><footer>{OTHER}</footer>",
        "",
    ),
    "entities": (
        "<p>a &amp; b&nbsp;&lt;i&gt; &#233;&#x20AC; <b>c</b>d\n\te &amp;amp;</p>",
        "a & b <i> é€ cd e &amp;",
    ),
    "scripts and hidden text": (
        f'<title>T</title><style>p{{}}</style><script>x="</p><p>{OTHER}"</script><!-- <p>{OTHER}</p> -->{BODY}'
        f'<p hidden>{OTHER}</p><div style="display: none"><p>{OTHER}</div>',
        TEXT,
    ),
    "marked furniture": (
        f'<header><h1>Site</h1></header><div id="cookieBar">{OTHER}</div><main><article><header><h1>Title</h1>'
        f'<p>Share this</p></header>{BODY}<div class="ad-slot">{OTHER}</div><h2>More</h2><p>End.</p>'
        f"<form><label>{OTHER}</label></form><footer>{OTHER}</footer></article>"
        f'<section class="comments"><article><p>{REMARK * 9}</p></article></section></main><aside>{REMARK}</aside>',
        f"Title\n{TEXT}\nMore\nEnd.",
    ),
    "unmarked containers": (
        f'<div class="a"><p>{OTHER}</p></div><div class="b">{LINKS}</div>'
        f'<div class="c"><h1>Title</h1><div class="d">{BODY}'
        f'<div class="e">{LINKS}</div><p>End.</p></div></div><div class="f"><div class="g"><p>{REMARK}</p></div>'
        f'<div class="g"><p>{REMARK}</p></div></div><div class="h">{OTHER}</div>',
        f"Title\n{TEXT}\nEnd.",
    ),
    "no structure but the distribution": (
        f"<p>Welcome back</p>{LINKS}<h2>Title</h2>{BODY}{LINKS}<p>All rights reserved</p><p>Imprint</p>",
        f"Title\n{TEXT}",
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{FIRST}<br><br>Short.<br>{SECOND}<td><p>{THIRD}<p>More<tr><td>Imprint</table>",
        TEXT,
    ),
    "a block per paragraph": (
        f"<div><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div><div>{OTHER}</div>",
        TEXT,
    ),
    "lists, tables and links in the article": (
        f"<article>{BODY}<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>"
        "<p><a href=x>source</a></p><p>End.</article>",
        f"{TEXT}\none\ntwo\n3\n4\nsource\nEnd.",
    ),
    "wrapped in furniture": (
        f'<form><div class="sidebar-layout"><nav>{LINKS}</nav>'
        f'<div class="tag-social"><h1>Title</h1>{BODY}</div></div></form>',
        f"Title\n{TEXT}",
    ),
    "broken markup": (
        f"</div><ARTICLE><p title='a>b'><b>{FIRST}<br><p>Short.</i></b><p>{SECOND}",
        TEXT,
    ),
    "marked sections and huge references": (
        f"<![foo]><?pi?><p>a &#{'9' * 5000}; &#{'0' * 5000}66; &#x110000;</p><![ x",
        "a \ufffd B \ufffd",
    ),
    "sections of different classes": (
        f'<main><section class="intro"><p>{THIRD}</p></section><section class="body">{BODY}</section>'
        f'<section class="end"><p>End.</p></section></main><div>{OTHER}</div>',
        f"{THIRD}\n{TEXT}\nEnd.",
    ),
    "a lead beside the text": (
        f'<nav>{LINKS}</nav><div class="lead">{THIRD}</div><div class="text">{BODY}</div>',
        f"{THIRD}\n{TEXT}",
    ),
    "a headline and lead far above the text": (
        f"<div>{OTHER}</div><div><div><div><h1>Title</h1><p>{THIRD}</p></div></div><div><div>{BODY}</div></div></div>",
        f"Title\n{THIRD}\n{TEXT}",
    ),
    "ids made from headings": (
        f'<article class="post comments-open"><h2>Title</h2><section id="social-impact">{BODY}</section>'
        f'<section id="related-work">{THIRD}</section><div id="related-posts">{OTHER}</div></article>',
        f"Title\n{TEXT}\n{THIRD}",
    ),
    "a lead in the header and an inline advert": (
        f'<article><header><h1>Title</h1><p>{THIRD}</p></header><ins class="adsbygoogle">{OTHER}</ins>{BODY}</article>',
        f"Title\n{THIRD}\n{TEXT}",
    ),
    "a closing sentence that is mostly a link": (
        f'<div>{BODY}<p>See <a href="/">the whole report</a>.</p></div>{LINKS}',
        f"{TEXT}\nSee the whole report.",
    ),
    "an advert in an unmarked article": (
        f'<div>{BODY}<p class="ad">{OTHER}</p><p>End.</p></div>',
        f"{TEXT}\nEnd.",
    ),
    "one paragraph above long unmarked comments": (
        f"<div><div><h1>Title</h1><p>{FIRST}</p></div><div>{f'<div><p>Pat</p><p>{REMARK}</p></div>' * 3}</div></div>",
        f"Title\n{FIRST}",
    ),
    "a headline above the article": (
        f"<h1>Title</h1><article>{BODY}</article>",
        f"Title\n{TEXT}",
    ),
    "short lines before the surge": (
        f"<div>{'<p>Short.</p>' * 4}{BODY}</div>",
        "Short.\n" * 4 + TEXT,
    ),
    "a tie": (f"<article>{FIRST}</article><article>{FIRST[::-1]}</article>", FIRST),
    "very long and deep": ("<div>" * 5000 + BODY * 3000, "\n".join([TEXT] * 3000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page, "mine") for name, (page, _) in PAGES.items()] * 2
    result = with_main_text(
        create_small_df(spark, rows, "name string, html string, text string")
    ).collect()
    assert len(result) == len(rows)
    return {row.name: row.text for row in result}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!",
    "<![",
    "<!--",
    "-->",
    "<?",
    "&",
    "&#",
    "&#x",
    "9" * 4400,
    *";\"'= /x",
]
HTML_FRAGMENTS += [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "a p li td tr h1 div nav main article script".split()
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3), max_size=40))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 4, 15, 40, 200]), max_size=30),
    st.integers(1, 5),
    st.sampled_from([30, 80]),
)
def test_unstructured_page_boundaries_match_sliding_window_reference(
    lengths, window_size, threshold
):
    blocks = [str(index).ljust(length, "x") for index, length in enumerate(lengths)]
    page = "".join(
        f"<p>{block}" if length else f"<p><a>{block}</a>"
        for block, length in zip(blocks, lengths)
    )
    window_sums = {
        start: sum(lengths[max(start, 0) : start + window_size])
        for start in range(1 - window_size, len(lengths) + 1)
    }
    expected_blocks, region_start = [], None
    for start, total in window_sums.items():
        if (
            region_start is None
            and total
            and total >= min(threshold, max(window_sums.values()))
        ):
            region_start = next(
                index for index in range(max(start, 0), len(lengths)) if lengths[index]
            )
        elif region_start is not None and not total:
            expected_blocks = expected_blocks + blocks[region_start:start]
            region_start = None
    assert extract_main_text(
        page, ExtractionConfig(window_size, threshold)
    ) == "\n".join(expected_blocks)


def test_sliding_window_finds_article_in_boilerplate_without_hints():
    def wrap_in_divs(*parts):
        return "".join(f"<div><div>{part}</div></div>" for part in parts)

    page = wrap_in_divs(
        LINKS, OTHER, f"<h1>Title</h1>{BODY}", wrap_in_divs(THIRD, OTHER), "Imprint"
    )
    assert (
        extract_main_text(page, ExtractionConfig(use_hints=False)) == f"Title\n{TEXT}"
    )
    assert OTHER in extract_main_text(
        page, ExtractionConfig(window_lines=50, use_hints=False)
    )


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(create_small_df(spark, [], "html string")).collect() == []


def test_query_returns_text_blocks_of_article_element(spark, larger_sample_dir):
    expected = {}
    for page_id, page in read_table_rows(larger_sample_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id] = (text, len(text))
    assert {
        row.page_id: row[2:]
        for row in queries.page_texts(spark, larger_sample_dir).collect()
    } == expected
