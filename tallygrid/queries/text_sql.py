"""DuckDB reference SQL for the text queries."""


def _tokens(line_expr: str = "line") -> str:
    return f"""(
        SELECT line_id, file_name, generate_subscripts(pieces, 1)::INT AS word_no,
            unnest(pieces) AS word
        FROM (
            SELECT *, string_split(rtrim({line_expr}, ' '), ' ') AS pieces FROM text_lines
            WHERE NOT regexp_full_match({line_expr}, ' +')
        )
    )"""


_TOKENS = _tokens()
_COMMA_TOKENS = _tokens("replace(line, ',', ' ')")
_WORDS = f"(FROM {_TOKENS} WHERE word <> '')"

LINE_COUNT = "SELECT count(*) AS line_count FROM text_lines"

FILE_SUMMARY = """
    SELECT file_name, count(*) AS line_count, count(*) FILTER (line = '') AS empty_lines,
        max(length(line))::INT AS longest_line
    FROM text_lines
    GROUP BY file_name
"""

TOKENS = f"SELECT line_id, word_no, word FROM {_TOKENS}"

WORD_COUNTS_PER_FILE = (
    f"SELECT file_name, word, count(*) AS word_count FROM {_TOKENS} GROUP BY ALL"
)

WORD_COUNTS = f"SELECT word, count(*) AS word_count FROM {_TOKENS} GROUP BY word"

COMMA_SPLIT_WORD_COUNTS = (
    f"SELECT word, count(*) AS word_count FROM {_COMMA_TOKENS} GROUP BY word"
)

WORD_COUNT_LISTING = f"""
    SELECT row_number() OVER (ORDER BY word_count DESC, word) AS place,
        word || ':' || word_count AS entry
    FROM ({WORD_COUNTS})
"""

VOCABULARY_SIZE = f"""
    SELECT file_name, count(word) AS word_count, count(DISTINCT word) AS vocabulary_size
    FROM text_lines LEFT JOIN {_TOKENS} USING (line_id, file_name)
    GROUP BY ROLLUP (file_name)
"""

TOP_WORDS_PER_FILE = f"""
    SELECT file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY word_count DESC, word)::INT AS place,
        word, word_count, (sum(word_count) OVER (PARTITION BY word))::BIGINT AS overall_count
    FROM ({WORD_COUNTS_PER_FILE})
    WHERE word <> ''
    QUALIFY place <= 10
"""

WORD_FREQUENCY_SPECTRUM = f"""
    SELECT word_count, count(*) AS distinct_words,
        sum(sum(word_count)) OVER (ORDER BY word_count DESC) / sum(sum(word_count)) OVER ()
            AS coverage
    FROM ({WORD_COUNTS})
    WHERE word <> ''
    GROUP BY word_count
"""

WORD_PAIR_COUNTS = f"""
    SELECT first_word, second_word, count(*) AS pair_count,
        count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS follow_share
    FROM (
        SELECT word AS first_word,
            lead(word) OVER (PARTITION BY line_id ORDER BY word_no) AS second_word
        FROM {_WORDS}
    )
    WHERE second_word IS NOT NULL
    GROUP BY first_word, second_word
"""

# DuckDB lowercases one character at a time, so Unicode's two special lowercasing rules are handled
# explicitly: the dotted capital I and the word-final sigma.
FOLDED_WORD_COUNTS = r"""
    SELECT
        lower(regexp_replace(
            replace(spelling, 'İ', 'i' || chr(775)),
            '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}\p{Lm}]*)Σ([\p{Mn}\p{Lm}]*(?:$|[\p{Nd}\p{Lo}]))',
            '\1ς\2', 'g'
        )) AS word,
        count(*) AS word_count, count(DISTINCT spelling) AS spelling_count
    FROM (
        SELECT unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS spelling FROM text_lines
    )
    GROUP BY ALL
"""

DOCUMENT_WORD_COUNTS = r"""
    SELECT lang, word, count(*) AS word_count, count(DISTINCT doc_id) AS document_count
    FROM (SELECT doc_id, lang, unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents)
    GROUP BY lang, word
"""
