"""Which elements of a page are left unread."""

from __future__ import annotations

import pytest

from steerage.llm import main_text


@pytest.mark.parametrize("element", [
    "<svg-icon name=x></svg-icon>", "<select-menu>", "<title-bar></title-bar>", "<svg/>", "<svg class='a>b' />",
    "<svg><path d='M0'/></svg>", "<script>if (a<b) x()</script >", "<SVG\nwidth='1'>no</SVG>", "<style>p {}</style>"])
def test_text_after_an_element_stays(element):
    _, blocks = main_text.read_page(f"<p>one</p>{element}<p>the article</p>")
    assert [text for _, text in blocks] == ["one", "the article"]
