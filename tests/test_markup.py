"""Test HTML parsing edge cases that the sample pages do not cover."""

import pytest

from forecourt.functions.markup import Page


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<a><h2>closed by its parent</a>outside", "closed by its parent"),
        ("<h2>never <b>closed", "never closed"),
        ("<h2>stray </i>end tag</H2 >outside", "stray end tag"),
        ("<h2>a<br>b</br>c</h2>", "abc"),
        ("<h2/>outside", ""),
        ("<h2 id=a/>slash in a bare value</h2>", "slash in a bare value"),
        ("<h2>a<style>h2 {}</h2></STYLE>b</h2>", "ab"),
        ("<h2 title='<!--'>a</h2><!-- -->", "a"),
        ("<h2>a<!-- never ends </h2>", "a"),
        ("<scripted><h2>1 < 2 &amp;lt; 3 & 4</h2>", "1 < 2 &lt; 3 & 4"),
    ],
)
def test_extracts_element_text(markup, text):
    page = Page(markup)
    assert [page.text(element) for element in page.find_all("h2")] == [text]


def test_parses_attribute_syntax_variants():
    page = Page(
        """<a HREF = "/x?a=1&region=2&amp;b=&#51;" hidden b='say "hi"'c=bare d="">"""
    )
    assert page.attributes(page.find_all("a")[0]) == {
        "href": "/x?a=1&region=2&b=3",
        "hidden": "",
        "b": 'say "hi"',
        "c": "bare",
        "d": "",
    }


@pytest.mark.parametrize("ending", ["</script>after", ""])
def test_preserves_script_content_with_or_without_end_tag(ending):
    code = '{"a": "<b>&amp;</scripted>", "b": 1}'
    page = Page(f"<script>{code}{ending}")
    assert [page.code(script) for script in page.find_all("script")] == [code]
