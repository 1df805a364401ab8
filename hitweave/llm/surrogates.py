"""Replace personal data in texts by keyed surrogates of the same kind.

E-mail addresses, IP addresses, phone, card and bank account numbers, and
names after a form of address are found by patterns. Each distinct value gets
one surrogate, derived from a secret key: the same value always becomes the
same surrogate, in whichever format it is written, and different values stay
different. A surrogate that another value has, or that is itself a value of
the corpus, is drawn again, with more letters where the format allows it.

Digits stay digits and letters stay letters of their case; card numbers keep
a valid or invalid check digit. Names are made of syllables of their own
script, with an ending for the gender that any form of address before them tells.

Defined cases: NULL and empty texts stay as they are, as do texts without
personal data. Repeated rows are changed alike. All columns are kept.
"""

from __future__ import annotations

import hmac
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitweave.llm.text import row_key, staged

# Forms of address and the gender that they tell: m, f or n (not told).
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "n", "Prof": "n", "Herr": "m", "Herrn": "m", "Frau": "f",
    "Monsieur": "m", "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f",
    "Господин": "m", "Госпожа": "f", "Κύριος": "m", "Κυρία": "f",
}
# Phone numbers have 8 to 15 digits, in groups of at least two: after a +, or after an area code that stands apart.
# Only the country code may have one digit after it, and only area codes have brackets.
AFTER_COUNTRY = "|".join(rf"(?<=\+\d{{{n}}})" for n in (1, 2, 3))
AFTER_AREA = "|".join(rf"(?<=\(\d{{{n}}})" for n in range(1, 6))
BRACKET = rf"(?:{AFTER_AREA})\)[ .-]?"
ABROAD = rf"\+\d(?:(?:(?:{AFTER_COUNTRY})[ .-]?\(?|{BRACKET}|[ .-](?=\d\d))?\d){{7,14}}"
# A long group after a point is a decimal fraction.
AT_HOME = rf"(?=\(\d{{1,5}}\)|\d{{2,5}}[ .-])\(?\d(?:(?:{BRACKET}|[ -](?=\d\d)|\.(?=\d{{2,5}}(?!\d)))?\d){{7,14}}"
CAPITALS = "".join(c for c in map(chr, range(0x2000)) if c.isupper() or c.istitle())
NAME = rf"[{CAPITALS}][^\W\d_]+"
PERSONAL = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w+.,-])\d(?:[ -]?\d){12,18}(?!\w|\.\d))"
    r"|(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    rf"|(?P<phone>(?<![\w.,])(?:{ABROAD}|{AT_HOME})(?!\w|\.\d))"
    rf"|\b(?P<title>{'|'.join(TITLES)})\b\.? (?P<name>{NAME}(?: {NAME})?)"
)
# What any of the patterns needs: texts without it are left alone unread. Every character of the corpus is tried, so
# one look at it comes first, and only those that can begin a match are held against the alternatives.
BEGINNINGS = "@0123456789" + "".join(sorted({title[0] for title in TITLES}))
MAY_HOLD = rf"(?=[{BEGINNINGS}])(?:@|\d[ .()-]*\d|{'|'.join(TITLES)})"

# Syllables of made-up names per script: consonants, vowels, and endings for m, f and n.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"m": "n", "f": "a", "n": "e"}),
    "greek": ("βγδζκλμνπρστφχ", "αειου", {"m": "ς", "f": "α", "n": "ι"}),
    "cyrillic": ("бвгдзклмнпрстф", "аеиоу", {"m": "н", "f": "а", "n": "о"}),
}


def find_personal(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Kind (for given names with the gender told: ``given-m``), normal form, start and end of every value in ``text``."""
    for match in PERSONAL.finditer(text):
        kind, start = match.lastgroup, match.start()
        if kind == "name":
            gender, words = TITLES[match["title"]], match["name"].split(" ")
            at = match.start("name")
            for i, word in enumerate(words):
                # The last word is the family name, so that "Mr Smith" and "Mr John Smith" agree.
                yield ("family" if i == len(words) - 1 else f"given-{gender}"), word.lower(), at, at + len(word)
                at += len(word) + 1
            continue
        value = match[0].lower() if kind == "email" else re.sub(r"[^A-Z0-9]", "", match[0])
        if kind == "ip":
            value = match[0]
        yield kind, value, start, match.end()


def luhn(digits: str) -> int:
    """Sum of a card number modulo 10; 0 if its check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def script_of(letter: str) -> str:
    """The script in which a made-up name is written."""
    code = ord(letter)
    return "greek" if 0x370 <= code < 0x400 or 0x1F00 <= code < 0x2000 else "cyrillic" if 0x400 <= code < 0x530 else "latin"


def surrogate(kind: str, value: str, key: bytes, attempt: int, gender: str = "n") -> str:
    """The ``attempt``-th surrogate of a normal form."""
    seed = f"{attempt}:{kind}:{value}".encode()
    blocks = range(1 + (len(value) + attempt) // 40)
    draws = int.from_bytes(b"".join(hmac.digest(key, seed + i.to_bytes(4), "sha512") for i in blocks))

    def draw(n: int) -> int:
        nonlocal draws
        draws, chosen = divmod(draws, n)
        return chosen

    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind in ("family", "given"):
        consonants, vowels, endings = SCRIPTS[script_of(value[0])]
        syllables = max(2, len(value) // 2) + attempt // 4
        made = "".join(consonants[draw(len(consonants))] + vowels[draw(len(vowels))] for _ in range(syllables))
        return made + (endings[gender] if kind == "given" else "")
    local, at, domain = value.partition("@")

    def letter(c: str) -> str:
        if c.isdigit():
            return str(draw(10))
        if c.islower() or c.isupper():
            return chr((97 if c.islower() else 65) + draw(26))
        # A letter without case becomes one of its neighbours in the character table.
        near = [n for n in map(chr, range(ord(c) & ~63, (ord(c) & ~63) + 64)) if n.isalpha()] if c.isalpha() else [c]
        return near[draw(len(near))]

    if kind == "email":
        # Short addresses have few surrogates of their own length.
        more = "".join(chr(97 + draw(26)) for _ in range(attempt))
        return "".join(map(letter, local)) + more + at + "".join(map(letter, domain.rpartition(".")[0])) + ".example"
    head = {"phone": 1, "account": 2}.get(kind, 0)  # country codes stay
    made = value[:head] + "".join(map(letter, value[head:]))
    if kind == "card":
        made = made[:-1] + next(str(d) for d in range(10) if (luhn(made[:-1] + str(d)) == 0) == (luhn(value) == 0))
    return made


def written_like(made: str, mention: str, kind: str) -> str:
    """A surrogate in the format of the mention that it replaces."""
    if kind in ("family", "given"):
        return made.upper() if mention.isupper() else made.capitalize()
    if kind in ("email", "ip"):
        return made
    characters = iter(made)
    return "".join(next(characters) if c.isalnum() else c for c in mention)


def distinct_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """One surrogate per (kind, value, gender), none shared and none a value itself."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            columns = [rows[c] for c in ("kind", "value", "attempt", "gender")]
            yield rows.assign(surrogate=[surrogate(k, v, key, a, g) for k, v, a, g in zip(*columns, strict=True)])

    schema = "kind string, value string, gender string, attempt int, settled boolean, surrogate string"
    state = values.withColumns({"attempt": F.lit(0), "settled": F.lit(False)})
    while True:
        drawn = staged(state.mapInPandas(draw, schema), "surrogates_drawn")
        claim = lambda text, rank: drawn.select("kind", F.col(text).alias("surrogate"), F.struct(rank, "value").alias("c"))
        rank = F.when(F.col("settled"), 1).otherwise(2).alias("rank")
        claims = claim("value", F.lit(0).alias("rank")).union(claim("surrogate", rank))
        owners = staged(claims.groupBy("kind", "surrogate").agg(F.min("c").alias("owner")), "surrogate_owners")
        own = (F.col("owner.rank") > 0) & (F.col("owner.value") == F.col("value"))
        judged = drawn.join(owners, ["kind", "surrogate"]).select(
            "kind", "value", "gender", "attempt", own.alias("settled"), "surrogate"
        )
        judged = staged(judged, "surrogates")
        if judged.where(~F.col("settled")).isEmpty():
            return judged.select("kind", "value", "surrogate")
        again = F.when(F.col("settled"), F.col("attempt")).otherwise(F.col("attempt") + 1)
        state = judged.select("kind", "value", "gender", again.alias("attempt"), "settled")


def replace_personal(
    docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text", count_column: str = "n_replaced"
) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text_column``, and their number in ``count_column``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(k, *x) for k, text in zip(rows["row_key"], rows["text"], strict=True) for x in find_personal(text)]
            yield pd.DataFrame(found, columns=["row_key", "kind", "value", "start", "end"])

    text = F.col(text_column)
    may_hold = F.coalesce(text.rlike(MAY_HOLD), F.lit(False))
    rows = docs.where(may_hold).select(row_key(F.col(id_column), text).alias("row_key"), text.alias("text"))
    found = rows.mapInPandas(find, "row_key long, kind string, value string, start int, end int")
    told = F.nullif(F.substring_index("kind", "-", -1), F.lit("n")).alias("told")
    mentions = staged(found.withColumns({"told": told, "kind": F.substring_index("kind", "-", 1)}), "personal_mentions")
    # One surrogate for a given name, however its owner is addressed.
    values = mentions.groupBy("kind", "value").agg(F.coalesce(F.min("told"), F.lit("n")).alias("gender"))
    made = distinct_surrogates(staged(values, "personal_values"), key)
    # One text's mentions come together; a repeated row's are the same and count once.
    spans = mentions.join(made, ["kind", "value"]).groupBy("row_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "kind", "surrogate"))).alias("spans")
    )
    spans = staged(spans, "personal_spans").withColumnRenamed("row_key", "spans_key")

    @F.pandas_udf("string")
    def rewritten(texts: pd.Series, starts: pd.Series, ends: pd.Series, kinds: pd.Series, made: pd.Series) -> pd.Series:
        result = []
        for text, *spans in zip(texts, starts, ends, kinds, made, strict=True):
            parts, at = [], 0
            for start, end, kind, new in zip(*spans, strict=True):
                parts += [text[at:start], written_like(new, text[start:end], kind)]
                at = end
            result.append("".join(parts) + text[at:])
        return pd.Series(result)

    kept = [docs[c] for c in docs.columns if c != text_column]
    order = [F.col(f"`{c}`") for c in [*docs.columns, count_column]]
    clean = docs.where(~may_hold).withColumn(count_column, F.lit(0)).select(*order)
    held = docs.where(may_hold)
    joined = held.join(spans, row_key(held[id_column], held[text_column]) == spans["spans_key"], "left")
    count = F.greatest(F.size("spans"), F.lit(0)).alias(count_column)
    same = joined.where(F.col("spans").isNull()).select(*kept, docs[text_column], count)
    new = rewritten(docs[text_column], *[spans[f"spans.{c}"] for c in ("start", "end", "kind", "surrogate")])
    changed = joined.where(F.col("spans").isNotNull()).select(*kept, new.alias(text_column), count)
    return clean.unionByName(same).unionByName(changed)


def surrogate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with surrogates for their personal data.

    The Spark setting ``spark.hitweave.surrogateKey`` holds the secret key. Without
    one, each run draws its own, and its surrogates match no other run's.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    key = spark.conf.get("spark.hitweave.surrogateKey", None)
    return replace_personal(docs, key.encode() if key else os.urandom(32))
