"""Page extraction on small pages made up for the test."""

from wellspring.llm.pages import common_lines, extract_text, lines_of, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class="top ad-slot">Buy <div>now</div></div><div id=sidebar>Side</div>
<article><h1>Title &amp; more</h1><p>One<br>two  &eacute;&#233; <b>th</b>ree<p>Unclosed &lt;tag&gt; 1 < 2
<div class="comments"><p>Nice!</div><form>Search <input></form><ul><li>x<li>y</ul></article><footer>&copy; us</footer>"""


def test_markup_decides():
    assert main_text(lines_of(PAGE), None) == "Title & more\n\nOne two éé three\n\nUnclosed <tag> 1 < 2\n\nx\n\ny"
    assert main_text(lines_of(PAGE), lines_of(PAGE)).startswith("Title")
    assert lines_of("") == [] and lines_of("<nav>only") == []


def test_frames_end_where_html_ends_them():
    text = lambda html: main_text(lines_of(html), None)
    story = "<p>A long story that goes on for quite a while.<p>And it ends here."
    told = "A long story that goes on for quite a while.\n\nAnd it ends here."
    assert text(f'<article><p class="notice">Cookies{story}</article><article><p>More</article>') == told + "\n\nMore"
    assert text(f'<article><ul><li class="share">Share<li>x</ul><div><p class="ad">Buy</div>{story}</article>') == "x\n\n" + told
    assert text(f'<table><tr><td class="menu">Menu<td>{story}<tr><td>x</table>') == told + "\n\nx"
    assert text(f'<dl><dt class="ad">Buy<dd>{story}</dl>') == told


def test_wrapper_with_most_of_the_text_is_no_frame():
    story = "A long story that goes on for quite a while."
    page = f'<nav>{story * 3}</nav><div class="layout has-sidebar"><div class="sidebar">Side</div><p>{story}</p></div><p>End'
    assert main_text(lines_of(page), None) == f"{story}\n\nEnd"


def test_common_lines_are_a_longest_subsequence():
    assert common_lines(list("abcbdab"), list("bdcaba")) in ({1, 2, 3, 5}, {1, 3, 5, 6}, {1, 4, 5, 6}, {1, 2, 5, 6}, {3, 4, 5, 6})
    assert common_lines(["x"] * 5, ["x"]) == {0, 1, 2, 3, 4}
    assert common_lines([], ["x"]) == set()


def test_frame_goes_by_difference(spark):
    plain = "<body><div>Site name</div><p>Story {0} begins.</p><p>It ends {0}.</p><div>All rights reserved</div>"
    rows = [(i, f"http://s.example.org/{i}", plain.format(i), "x") for i in range(30)]
    rows += [(30, None, plain.format(30), "x"), (31, "http://alone.example.org/", "<p>a", "x"), (32, "", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert all(got[i] == f"Story {i} begins.\n\nIt ends {i}." for i in range(30))
    assert got[30].startswith("Site name") and got[31] == "a" and got[32] == ""
    assert extract_text(pages.limit(0)).count() == 0
