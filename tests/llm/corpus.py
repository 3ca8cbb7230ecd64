"""Small made-up corpora for the tests of this folder."""

import random

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts: dict[int, str | None] | list[tuple]):
    """A documents table of these texts, spread over a few partitions."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, "en", f"src{k % 3}", None if t is None else len(t)) for k, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(3)


def odd_corpus(seed: int = 5) -> dict[int, str | None]:
    """Nulls, blanks, exact and near copies, shared passages, repeats within a text and a long text."""
    rng = random.Random(seed)
    shared, texts = words(rng, 40), {}
    for i in range(40):
        body = words(rng, rng.choice([0, 1, 4, 12, 13, 14, 60, 200]))
        if i % 3 == 0:
            at = rng.randrange(len(body) + 1)
            body[at:at] = shared[:rng.choice([12, 13, 25, 40])]
        texts[i * 7 + 3] = rng.choice([" ", "\n", "\t ", "  "]).join(body)
    near = texts[3 + 7 * 6].split() or words(rng, 90)
    texts |= {500: None, 501: "", 502: " \n\t ", 503: " ".join(near), 504: " ".join(near), 505: " ".join([*near[:-1], "end"]),
              506: "la " * 60, 507: "é ß x 漢字 " * 8, 508: " ".join(words(rng, 5000)), 509: "x" * 3000}
    return texts
