"""Tests for URL filtering and HTML main-text extraction on synthetic pages."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.frames import create_local_dataframe
from flowsieve.llm.dom import node_features, parse_pages
from flowsieve.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    train_node_model,
)
from flowsieve.llm.page_layouts import generate_example_page, generate_layout_examples
from flowsieve.llm.queries import TRAINING_LAYOUTS
from flowsieve.llm.url_filter import RULE_SCHEMA, apply_url_rules
from flowsieve.operators import joins
from flowsieve.session import default_settings
from tests.llm.made_up import make_corpus, sort_rows, generate_text

URL_SCHEMA = "page_id long, url string"
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_best_matching_rule_determines_verdict(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rules = [
        ("allow", "org", "/", 1),
        ("block", "Site.org", "/en/1", 1),
        ("block", "*^bets^*", None, None),
        ("allow", "tie.net", "/", 0),
        ("block", "tie.net", "/", 0),
        ("block", None, "/*.exe", 0),
        (None, "net", "/", 9),
    ]
    cases = [
        (
            "https://WWW.Site.ORG/en/17?x=/y#z",
            "www.site.org",
            "/en/17",
            "site.org/en/1",
            "block",
        ),
        ("http://mysite.org/en/1", "mysite.org", "/en/1", "org/", "allow"),
        ("http://site.org/EN/1", "site.org", "/EN/1", "org/", "allow"),
        ("http://sitexorg/en/1", "sitexorg", "/en/1", None, "allow"),
        ("http://site.org.Évil.net/en/1", "site.org.Évil.net", "/en/1", None, "allow"),
        ("http://a.net/site.org/en/1", "a.net", "/site.org/en/1", None, "allow"),
        ("http://site.org?u=http://b/", "site.org", "", None, "allow"),
        ("http://site.org:80/en/1", "site.org:80", "/en/1", None, "allow"),
        ("http://free-bets.net", "free-bets.net", "", "*^bets^*", "block"),
        ("http://free-bets.org/", "free-bets.org", "/", "org/", "allow"),
        ("http://alphabets.net/bets", "alphabets.net", "/bets", None, "allow"),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
        (
            f"x://a.net/{'b/' * 20_000}\n.exe",
            "a.net",
            f"/{'b/' * 20_000}\n.exe",
            "*/*.exe",
            "block",
        ),
        ("site.org/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, *cases[0]),
    ]
    verdicts_df = apply_url_rules(
        make_corpus(spark, [row[:2] for row in rows], URL_SCHEMA),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
    )
    assert sort_rows(verdicts_df.drop("priority").collect()) == sort_rows(
        (row[0], *row[2:]) for row in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        verdicts_df._jdf.queryExecution().toString(),
    )


def test_token_index_matches_brute_force_rule_search(spark):
    rng = random.Random(1)

    def random_string(*alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, 4)))

    def rule_matches(rule: tuple, host: str, path: str) -> bool:
        host_pattern, path_pattern = (
            re.escape(glob).replace(r"\*", ".*") for glob in rule[1:3]
        )
        return bool(
            re.fullmatch(rf"(.*\.)?{host_pattern}", host)
            and re.match(path_pattern, path)
        )

    rules = [
        ("block", random_string(*"aabb.-*"), "/" + random_string(*"aabb/+*"), priority)
        for priority in range(150)
    ]
    addresses = [
        (random_string(*"ab.-"), "/" + random_string(*"ab/+")) for _ in range(400)
    ]
    pages_df = make_corpus(
        spark,
        [
            (page_id, f"s://{host}{path}")
            for page_id, (host, path) in enumerate(addresses)
        ],
        URL_SCHEMA,
    )
    actual = dict(
        apply_url_rules(pages_df, create_local_dataframe(spark, rules, RULE_SCHEMA))
        .select("page_id", "priority")
        .collect()
    )
    expected = [
        max((rule[3] for rule in rules if rule_matches(rule, *address)), default=None)
        for address in addresses
    ]
    assert actual == dict(enumerate(expected)) and len(set(expected)) > 15


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    pages_df = spark.range(40_000, numPartitions=4).selectExpr(
        "bigint(NULL) AS page_id", "'http://a.org/x' AS url"
    )
    verdicts_df = apply_url_rules(
        pages_df, create_local_dataframe(spark, [("block", "org", "/", 0)], RULE_SCHEMA)
    )
    partition_counts_df = (
        verdicts_df.where("verdict = 'block'")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    # AQE would otherwise coalesce these small partitions.
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 15_000


@pytest.fixture(scope="module")
def extract(spark):
    model = train_node_model(generate_layout_examples(spark, TRAINING_LAYOUTS))

    def extract_texts(*pages: str | None) -> list[str]:
        rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
        return [
            row.text
            for row in sorted(
                extract_main_text(
                    make_corpus(spark, rows, PAGE_SCHEMA), model
                ).collect()
            )
        ]

    return extract_texts


def test_extracts_article_from_handwritten_layouts(extract):
    first_paragraph = generate_text(1, 60)
    second_paragraph = generate_text(2, 45)
    comment = generate_text(3, 90)
    semantic_html = f"""<!DOCTYPE html><title>Site</title><script>var a = "<p>no</p>";</script>
        <header><h1>Site</h1><nav><a href=/>Home</a></nav></header><div class="cookie-notice">{generate_text(4, 20)}</div>
        <main><article><h1>Fish &amp; chips</h1><p>{first_paragraph}<p>Short<br>and <b>bold</b>&nbsp;&#33;
        <div class="ad">Buy now</div><ul><li>first<li>second <a href=x>link</a> here</ul><p hidden>secret</p>
        <p>{second_paragraph}</p><section id="comments"><article><p>{comment}</p></article></section></article>
        <aside><p>{generate_text(5, 70)}</p></aside></main>
        <form><p>Mail us</p><button>Go</button></form><footer>© us</footer>"""
    class_based_html = f"""<body class="has-sidebar"><div id="topMenu"><a>One</a> <a>Two</a></div><div class="wrap">
        <div class="post-content"><h1>Title</h1><p>{first_paragraph}</p><h2>More</h2><p>{second_paragraph}</p></div>
        <div class="reader-comments"><div><p>{comment}</p></div></div><div class=sidebar>{generate_text(6, 30)}</div></div>"""
    plain_html = f"""<div><ul><li><a>One</a><li><a>Two</a></ul></div><div><h1>Title</h1><p>{first_paragraph}</p><p>{second_paragraph}</p></div>
        <div><a>About</a> | <a>Contact</a></div>"""
    assert extract(semantic_html, class_based_html, plain_html) == [
        f"Fish & chips\n{first_paragraph}\nShort and bold !\nfirst\nsecond link here\n{second_paragraph}",
        f"Title\n{first_paragraph}\nMore\n{second_paragraph}",
        f"Title\n{first_paragraph}\n{second_paragraph}",
    ]


# Placeholders: STORY is a title and two paragraphs, ONE and TWO are those paragraphs, and NOISE is boilerplate text.
EDGE_CASE_LAYOUTS = {
    "nameless prose beside an article": "<div>NOISE</div><article>STORY</article><div class=x1><p>NOISE<p>NOISE</div>",
    "comments known by their heading": "<main>STORY<section><h2>3 Comments</h2><div><p>NOISE</div></section></main>",
    "names run together": "<div id=maincontent>STORY</div><ol class=commentlist><li>NOISE</ol><p id=cookiebar>NOISE",
    "inline adverts": "<article><h1>Title</h1><p>ONE <span class=ad>NOISE</span><p>TWO</p><ins class=ads>NOISE</ins>",
    "custom elements": "<cookie-banner>NOISE</cookie-banner><main>STORY<amp-ad>NOISE</amp-ad></main>",
    "labels for screen readers": "<main>STORY<div aria-label=Advertisement>NOISE</div></main>",
    "a layout table": "<table><tr><td><a>One</a><br><a>Two</a></td><td>STORY</td></tr><tr><td><a>About</a></table>",
    "subjects as classes": "<div class='post tag-social has-comments'><h2>Title</h2><p>ONE<p>TWO</div><footer>NOISE",
    "names within a sentence": "<main><h1>Title</h1><p><span class=comment>ONE</span><p><x-term>TWO</x-term></main>",
}


@pytest.mark.parametrize("layout", EDGE_CASE_LAYOUTS)
def test_extracts_article_from_edge_case_layouts(extract, layout):
    first_paragraph = generate_text(1, 60)
    second_paragraph = generate_text(2, 45)
    page = (
        EDGE_CASE_LAYOUTS[layout]
        .replace("STORY", "<h1>Title</h1><p>ONE</p><p>TWO</p>")
        .replace("NOISE", generate_text(3, 50))
    )
    assert extract(
        page.replace("ONE", first_paragraph).replace("TWO", second_paragraph)
    ) == [f"Title\n{first_paragraph}\n{second_paragraph}"]


def test_exact_match_rate_on_held_out_layouts(extract):
    pages, expected = zip(
        *(generate_example_page(f"held out {i}") for i in range(300)), strict=True
    )
    assert sum(map(str.__eq__, extract(*pages), expected)) >= 0.9 * len(pages)


def test_extraction_handles_edge_case_pages(extract):
    lines = [generate_text(seed, 30) for seed in range(5000)]
    long_html = f"<article><h1>Long</h1><p>{'<p>'.join(lines)}"
    nested_html = f"{'<div>' * 20_000}<article><h1>Deep</h1><p>{lines[0]}"
    boilerplate_html = "<nav><a>Home</a></nav><script>x</script><![oops]><!-- open"
    expected = [
        "",
        "",
        "",
        "\n".join(["Long", *lines]),
        f"Deep\n{lines[0]}",
        f"Deep\n{lines[0]}",
    ]
    assert (
        extract(None, "", boilerplate_html, long_html, nested_html, nested_html)
        == expected
    )
    assert extract() == []


TAGS = "p div li td tr a span button script br h1 svg".split()
MARKUP_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<p hidden>",
    "<![",
    "<!",
    "&#",
    "<",
    ">",
    "x",
]


@settings(deadline=None, database=None, derandomize=True)
@given(
    page=st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS, f"&#{'9' * 5000};"]), max_size=30
    ).map("".join)
)
def test_arbitrary_markup_parses_to_tree_in_document_order(page):
    nodes = parse_pages([page])
    assert len(node_features(nodes)) == len(nodes)
    assert all(
        node.parent < index and not nodes[max(node.parent, 0)].text
        for index, node in enumerate(nodes)
    )


def test_decode_tree_finds_optimal_consistent_labelling():
    parents = [-1, 0, 1, 1, 3, 3, 0, 6, 0]
    is_text = [0, 0, 1, 0, 1, 1, 0, 1, 0]
    rng = random.Random(5)

    def is_consistent(labels: tuple[bool, ...]) -> bool:
        content_parents = {
            parent
            for parent, is_content in zip(parents, labels, strict=True)
            if is_content
        }
        return all(
            is_text[node] or labels[node] == (node in content_parents)
            for node in range(len(parents))
        )

    labellings = list(
        filter(is_consistent, product([False, True], repeat=len(parents)))
    )
    for _ in range(200):
        log_odds = [rng.gauss(0, 2) for _ in parents]
        expected = max(
            labellings,
            key=lambda labels: sum(
                score * is_content
                for score, is_content in zip(log_odds, labels, strict=True)
            ),
        )
        assert decode_tree(parents, is_text, log_odds) == list(expected)
