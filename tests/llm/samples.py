"""Small synthetic corpora for tests."""

import random

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
FUNCTION_WORDS = "the of and to a in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "  Two\twords ",
    "no\N{NO-BREAK SPACE}break\N{NEXT LINE}here\x1f\x00 ÉÈ éè e\N{COMBINING ACUTE ACCENT} Straße,",
    "漢字かな交じり文 😀😀 it's ΟΔΟΣ İ J\N{COMBINING CARON} 1234 Ünï!? \N{COMBINING TILDE}a",
    "<|endoftext|> <|ENDOFTEXT|>x<s> \N{LOWER ONE EIGHTH BLOCK}a</s>",
    "a b c a b c\n\n \na b c a b c\n \n#*$%&|<>",
]


def word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def generate_prose(seed, n_words=120):
    """Generate sentences of synthetic words, with up to four sentences per line."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        separator = (
            ".\n"
            if position % 40 == 0 or position == n_words
            else ". " if position % 10 == 0 else " "
        )
        words.append(
            (rng.choice(FUNCTION_WORDS) if position % 3 == 0 else word(rng)) + separator
        )
    return "".join(words).strip()


def documents(spark, rows, *extra_cols):
    """Create a DataFrame from (ID, text) pairs, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id LONG, text STRING").coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_cols))


def make_edge_case_rows(long_words=30_000):
    """Return the edge-case texts, a very long text, a duplicate row, a reused ID and a null ID."""
    id_edge_cases = [
        (50, generate_prose(1)),
        (50, generate_prose(1)),
        (51, generate_prose(2)),
        (51, generate_prose(3)),
        (None, generate_prose(4)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-7, generate_prose(0, long_words)),
        *id_edge_cases,
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
