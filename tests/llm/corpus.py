"""Small made-up documents for the corpus tests: copies, shared lines and passages, and odd rows."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows():
    """Rows with two extra columns whose names the operators use for results."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = text(70), "A line that many documents have"
    base = text(300)
    texts = [text(rng.randint(5, 400)) + "\n" + text(9) for _ in range(25)]
    texts += [text(40) + " " + passage + " " + text(40) for _ in range(12)]
    texts += [f"{text(12)}\n  {line.upper() if i % 2 else line}\t\n{text(6)}" for i in range(8)]
    for _ in range(12):
        words = base.split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [base, base, None, "", "   \n\t", "one", "One", "a b c", "é ü\x85ß 漢字 " * 40, "the " * 700, "12 34 -- !!", text(30_000)]
    out = [(i * 7 % 101, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "hot", "hot"][i % 5], 0, "x", 1) for i, t in enumerate(texts)]
    return [*out, out[3], out[30]]  # two rows are delivered twice


def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def texts_by_id():
    return dict(sorted((r[0], r[1] or "") for r in rows()))


def thue_morse(letters, length=1024):
    """Two different texts that polynomial hashes modulo a power of two can't tell apart, whatever their base."""
    bits = [i.bit_count() % 2 for i in range(length)]
    return ["".join(letters[b ^ flip] for b in bits) for flip in (0, 1)]
