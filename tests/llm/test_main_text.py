"""Tests for main text extraction on synthetic HTML pages with known article text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.main_text import extract_main_text, extract_page_text
from tests.llm import corpus

rng = random.Random(6)


def random_sentences(n):
    return " ".join(
        f"{corpus.random_text(rng, 5)}, {corpus.random_text(rng, 7)}." for _ in range(n)
    )


HEADLINE = corpus.random_text(rng, 6)
FIRST = random_sentences(4)
SECOND = random_sentences(3)
THIRD = random_sentences(5)
BODY = (
    f"<h1>{HEADLINE}</h1><p>{FIRST}<p>Short.</p><h2>Next</h2><p>{SECOND}</p>"
    f"<ul><li>one<li>two</ul><blockquote><p>So it is.</p></blockquote><p>{THIRD}</p>"
)
ARTICLE = f"{HEADLINE} {FIRST} Short. Next {SECOND} one two So it is. {THIRD}"
MENU = (
    "<ul>"
    + "".join(f"<li><a href=/{i}>{corpus.random_text(rng, 2)}</a>" for i in range(9))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader{i}</b><p>{random_sentences(2)}</p></div>" for i in range(8)
)
NOTICE = f"<p>{random_sentences(2)}</p>"

PAGES = {
    "semantic tags": (
        f"<header>Site</header><nav>{MENU}</nav><main><article>{BODY}</article>"
        f'<section id="comments">{COMMENTS}</section></main><aside>{NOTICE * 9}</aside>'
        f"<form><label>{random_sentences(1)}</label><button>Go</button></form><footer>{NOTICE}</footer>"
    ),
    "names without meaning": (
        f'<div class="k1">{MENU}</div><div class="q">{NOTICE}</div><div class="w">'
        f'<div class="xa">{BODY}</div><div class="xb">{NOTICE}{MENU}</div>'
        f'<div class="xc">{COMMENTS}</div></div><div class="z">{random_sentences(1)}</div>'
    ),
    "table layout": (
        f"<table><tr><td class=a>{MENU}<td class=b>{BODY}<td class=c>{NOTICE}"
        f"<tr><td>{random_sentences(1)}</table>"
    ),
    "frames inside the article": (
        f'<div class="post has-sidebar">{BODY}<div class="shareBox">{NOTICE}</div>{MENU}'
        f'<div>{random_sentences(1)}</div><p hidden>{FIRST}</p><p style="display: none">{FIRST}</p></div>'
    ),
    "headline apart, and generated names": (
        f'<div class="c3ad7f">{BODY.replace("</h1>", "</h1><div id=e91ad>")}</div></div>'
        f'<div class="b77e21">{NOTICE}</div>'
    ),
    "sections": "<article>"
    + BODY.replace("<ul>", "<section><ul>").replace("</ul>", "</section>"),
    "divs as paragraphs": (
        f"<div id=x><h1>{HEADLINE}</h1><div>{FIRST}</div><div>Short.</div><h2>Next</h2>"
        f"<div>{SECOND} one two</div><div>So it is. {THIRD}</div></div><div id=y>{NOTICE}</div>"
    ),
    "a form around everything": f"<form><nav>{MENU}</nav><div>{BODY}</div></form>",
    "straight in the body": f"<title>T</title><body>{MENU}{BODY}<div>{random_sentences(1)}</div>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert extract_page_text(PAGES[layout]) == ARTICLE


STORY = "<article><h1>Top</h1><p>In brief.</p></article>"
ESSAY = f"<p>{random_sentences(30)}</p>"
DISTRACTOR_PAGES = {
    "comments as articles": f"{STORY}<div id=comments>{f'<article>{ESSAY}</article>' * 3}</div>",
    "content of a sidebar": f"<aside><div class=content>{ESSAY}</div></aside>{STORY}",
    "no headline": f"<aside><div class=content>{ESSAY}</div></aside>{STORY.replace('h1', 'h2')}",
    "unnamed comments": f"<main>{STORY}<section><h2>Talk</h2><div>{ESSAY}</div></section></main>",
    "a layout named like a frame": f'<div class="right-sidebar">{STORY}</div><div>{ESSAY}</div>',
    "the site's name as a headline": f"<h1>Site</h1>{MENU}{STORY}",
    "a headed teaser": f"<aside><article><h1>Also</h1>{ESSAY}</article></aside>{STORY}",
}


@pytest.mark.parametrize("layout", DISTRACTOR_PAGES)
def test_prefers_tagged_article_over_longer_text(layout):
    assert extract_page_text(DISTRACTOR_PAGES[layout]) == "Top In brief."


def test_prefers_untagged_article_over_teasers():
    teaser = f"<article><h1>Also</h1>{NOTICE}</article>"
    for teasers in (f"<aside>{teaser}</aside>", f"<div>{teaser * 3}</div>"):
        assert extract_page_text(f"<div class=post>{BODY}</div>{teasers}") == ARTICLE


@pytest.mark.parametrize(
    ("inset", "text"),
    [
        ("<div class=highlight><pre>x = 1</pre></div>", "x = 1 "),
        ("<div class=scroll><table><tr><td>1<td>2</table></div>", "1 2 "),
        (f"<ins class=ad-slot>{SECOND}</ins>", ""),
        (
            "<p>Left <span class=advert>Buy <span>it</span> now</span> right.</p>",
            "Left right. ",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why "),
    ],
    ids=range(5),
)
def test_keeps_code_and_tables_but_removes_ads(inset, text):
    html = f"<article><p>{FIRST}</p>{inset}<p>{THIRD}</p></article>"
    assert extract_page_text(html) == f"{FIRST} {text}{THIRD}"


def test_extracts_article_split_across_containers():
    html = (
        f"<article><h1>Top</h1><div class=lead>Lead.</div><div class=one><p>{FIRST}<p>{THIRD}</div>"
        f"<div class=ad>{NOTICE}</div><div class=two><p>The end.</div></article>"
    )
    assert extract_page_text(html) == f"Top Lead. {FIRST} {THIRD} The end."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x20AC; x&nbsp;y", "a&b <i> é€ x y"),
        (
            "<p>un<b>bro</b>ken<br>line\n\t two <a href=x>link</a></p>",
            "unbroken line two link",
        ),
        (
            '<script>var t="</p>x";</script><style>p{}</style><!-- <p>c --><p>seen',
            "seen",
        ),
        (
            f"<div class=ad>{FIRST}</div><article><p>Hi</p></article><footer>{THIRD}",
            "Hi",
        ),
        (
            "<article><header><h1>Top</h1></header><p>Body text.</article>",
            "Top Body text.",
        ),
        ("</div></p><p>a <![bogus[ b ]]> c <a href='cut", "a c"),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<nav>{MENU}</nav><article></article><footer>{FIRST}</footer>", ""),
        ("<html><body></body></html>", ""),
    ],
    ids=range(10),
)
def test_html_parsing_matches_browser_rendering(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <? -- p a div svg &# &#x ; 999999 ' = é".split())
    )
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_for_every_row(spark):
    long_page = f"<article>{f'<p>{FIRST}</p>' * 5000}</article>"
    cases = [(None, ""), ("", ""), (BODY, ARTICLE), (BODY, ARTICLE)]
    cases.append((long_page, " ".join([FIRST] * 5000)))
    pages_df = corpus.make_df(
        spark, [(html, "old") for html, _ in cases], "html string, text string"
    )
    rows = extract_main_text(corpus.with_conflicting_columns(pages_df)).collect()
    assert corpus.to_multiset(row[:2] for row in rows) == corpus.to_multiset(cases)
    corpus.assert_conflicting_columns_preserved(rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def random_div_layout(rng):
    """Return a random page of ``div`` elements without attributes, and its article's words."""

    def prefixed_text(prefix, n_sentences):
        sentences = (
            corpus.random_text(rng, rng.randint(3, 14)) for _ in range(n_sentences)
        )
        return " ".join(
            f"{prefix}{word}" for word in f"{'. '.join(sentences)}.".split()
        )

    def random_links(n):
        return "".join(
            f"<li><a href=/>{prefixed_text('-', 1)}</a></li>" for _ in range(n)
        )

    blocks = [
        prefixed_text("+", 1),
        *(prefixed_text("+", rng.randint(1, 8)) for _ in range(rng.randint(2, 9))),
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    article = (
        f"<div><h1>{blocks[0]}</h1>{rng.choice([body, f'<div>{body}</div>'])}</div>"
    )
    comments = (
        f"<div><b>-name</b><p>{prefixed_text('-', rng.randint(1, 9))}</p></div>"
        for _ in range(12)
    )
    boilerplate = [
        f"<div><ul>{random_links(8)}</ul></div>",
        f"<div><p>{prefixed_text('-', 3)}</p><button>-OK</button></div>",
        f"<div><h3>-More</h3><p>{prefixed_text('-', 3)}</p><p>{prefixed_text('-', 2)}</p><ul>{random_links(4)}</ul></div>",
        f"<div><h3>-Replies</h3>{''.join(rng.sample(list(comments), rng.randint(1, 12)))}</div>",
        f"<div>{prefixed_text('-', 2)}</div>",
    ]
    html = "".join(rng.sample([article, *boilerplate], 6))
    return rng.choice([html, f"<div>{html}</div>"]), " ".join(blocks).split()


def test_extracts_articles_without_semantic_markup():
    rng, f1_scores = random.Random(24), []
    for html, expected in (random_div_layout(rng) for _ in range(300)):
        actual = extract_page_text(html).split()
        f1_scores.append(
            2 * sum(word[0] == "+" for word in actual) / (len(actual) + len(expected))
        )
    assert sum(f1_scores) / len(f1_scores) >= 0.97
