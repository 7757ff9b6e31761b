"""Small test corpora. All words and texts are synthetic."""

import re
from random import Random

from tests.helpers import make_df

SYLLABLES = {
    "aa": "ta ki mo ru ne sa lo pi".split(),
    "bb": "schw ög ün drä ft pf eck ung".split(),
    "cc": "жи ба ло ну ры ше ст ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words ",
    "a\xa0b\u2003c\u0085d\x1ce",
    "NUL\x00inside",
    "İstanbul ΣΟΦΟΣ straße \U0001f600\U0001f600 漢字 é",
    "line\nline\n\n \n \nline\r\nline",
    "123 456 !!! ###",
]

# Extra input columns whose names collide with the operators' intermediate columns.
COLLIDING_COLUMN_NAMES = "size words count digest ids score kept row label shard spans times component_id short".split()


def generate_text(num_words, seed=0, lang="aa"):
    """Generate sentences in a synthetic language in which short words are the most frequent."""
    rng, sentences = Random(seed), []
    while num_words > 0:
        sentence_length = min(rng.randint(6, 14), num_words)
        syllable_counts = (rng.choice([1, 2, 3, 4]) for _ in range(sentence_length))
        word_syllables = (
            rng.choices(SYLLABLES[lang], k=count) for count in syllable_counts
        )
        sentences.append(" ".join(map("".join, word_syllables)).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark, texts, langs=None, sources=None, ids=None):
    """Create a documents DataFrame with colliding extra columns; `ids` defaults to 0, 1, 2, ..."""
    columns = ids or range(len(texts)), texts, langs or ["aa"] * len(texts)
    rows = zip(*columns, sources or [None] * len(texts), strict=True)
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMN_NAMES)
    schema_ddl = (
        f"doc_id long, text string, lang string, source string, {extra_columns_ddl}"
    )
    return make_df(spark, [(*row, *COLLIDING_COLUMN_NAMES) for row in rows], schema_ddl)


def collect_sorted_by_id(df):
    """Collect a DataFrame's rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: -1 if row[0] is None else row[0])
