"""Small made-up corpus tables, with the odd rows that real ones hold."""

import random

WORDS = ["alpha", "beta", "Gamma", "delta", "été", "straße", "one", "two", "three", "42", "x|y", "#tag", "and", "the"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, failed string, root string"


def made_up_texts(seed=5):
    """Texts of many lengths, with repeated lines, passages and white space of all kinds."""
    rng = random.Random(seed)

    def prose(n):
        return " ".join(rng.choices(WORDS, k=n))

    passage = prose(12)
    texts = [None, "", " \n\t ", "One", "A b c", prose(8), prose(19), prose(20), prose(60), "a " * 50,
             f"{passage}\n{prose(5)}\n{passage} {passage}", "\n".join(["same line here"] * 7 + [prose(30)]),
             "menu | home | news | more " * 9, prose(4000), "\x0b".join(WORDS * 3), "it is " + "NO!! " * 30,
             "Überall Ängste & <b>fett</b>\r\nzwei  Leer\x0czeichen"]
    return texts + [prose(rng.randint(1, 90)) for _ in range(40)]


def documents(spark, n=None):
    """The made-up texts as documents in several languages, one of them NULL, in no order."""
    rng = random.Random(7)
    texts = made_up_texts()
    rows = []
    for i in range(n or len(texts)):
        text = texts[i % len(texts)]
        lang = rng.choice(["en"] * 9 + ["fr", "", None, "Ünï"])
        rows.append((i * 3, text, lang, rng.choice(["web", None]), None if text is None else len(text), "old", "old"))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3), rows


def store(spark, folder, **tables):
    """Write tables as a corpus folder and return its path."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
