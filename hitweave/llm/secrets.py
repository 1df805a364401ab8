"""Find secrets in texts by patterns and by character Markov models.

Three patterns find assignments of passwords and tokens, access keys and long
hexadecimal strings. Two character-bigram models then judge every other long
identifier: one learned from random keys of the usual alphabets, one from
ordinary names. An identifier whose log-likelihood ratio favours the random
strings is reported as kind ``model``.

Spans are in code points, end exclusive. Defined cases: a NULL or empty text
has no spans. Given no training samples at all, the models know only their
uniform prior and report nothing. Repeated rows are scanned each. Extra columns are
kept by ``scan_secrets`` and ``redact_secrets``; the former adds a column.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["model"]

# Identifiers that the models judge: at least 20 characters, with a letter and a digit.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

# Alphabets of generated keys: hexadecimal, base 32 and 36 in either case, base 62, and base 64 for texts and URLs.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
KEY_ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", LOWER + "234567", UPPER + "234567", LOWER + DIGITS, UPPER + DIGITS,
    LOWER + UPPER + DIGITS, LOWER + UPPER + DIGITS + "+/", LOWER + UPPER + DIGITS + "-_",
)
# Words that ordinary identifiers and paths are made of, in several languages.
NAME_WORDS = """
    access account action active address after agent album amount analysis annual answer archive article asset author
    backup balance batch before binary block board branch browser budget buffer build button cache calendar campaign
    category center change channel chapter check city class client cloud code collection column comment commit company
    config connection contact content context control copy corpus count country course create current customer daily
    data database date default delete delivery department description design detail device digital document domain
    download draft edition editor education element email employee energy engine english entry error event example
    export family feature field figure file filter final first folder format forum frame function future gallery game
    general global group growth guide handler health height help history home house image import index industry info
    input install invoice item journal json key language large last layer learning length level library license light
    link list local location login machine main manager market master matrix media member memory menu message method
    metric mobile model module month music name national network news node note number object office online option
    order output package page panel paper parent part password patient path payment people period person phone photo
    picture plan platform player point policy post power preview price print private process product profile program
    project property public quality query question queue random range rate record region release remote report request
    research response result review right role row sample schedule school science screen script search section security
    select server service session setting shared short simple size small social source special sport stage standard
    start state station status storage store stream string student study style summary supply support system table
    target task team technology template test text theme thread ticket time title token tool topic total track traffic
    training transfer travel type update upload url user value vector version video view volume warehouse water web
    week weight width window word work world year zone
    abteilung anfrage anleitung anzeige aufgabe auftrag ausgabe beispiel bericht bestellung bild datei daten deutsch
    eingabe entwicklung ergebnis fehler gesellschaft geschichte jahr kunde lager nachricht nummer rechnung schule
    seite sprache stadt strasse tabelle unternehmen verwaltung verzeichnis werkzeug wirtschaft woche zeit
    adresse annee bibliotheque bonjour commande compte conseil demande developpement dossier ecole entreprise equipe
    exemple facture fichier jour langue livre maison message mois nouvelle numero page paiement produit question
    rapport recherche reponse semaine societe travail utilisateur ville voyage
    archivo ayuntamiento busqueda calle ciudad cliente codigo correo cuenta desarrollo ejemplo empresa escuela fecha
    gobierno historia informe lengua libro mensaje nombre noticia numero pagina pedido producto pregunta proyecto
    respuesta semana servicio sociedad trabajo usuario
""".split()

# Character classes of the models: each letter and digit, and one class for the rest.
ALPHABET = LOWER + UPPER + DIGITS
CLASSES = len(ALPHABET) + 1
# Weight, in pairs, of a class's overall share against its share after a given class.
PRIOR = 50

SPAN = "struct<start:int,kind:int,end:int>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"


def _found(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one pattern: leftmost matches, without those that are too short.

    Splitting by the pattern gives the text between matches, so the running
    sum of both lengths is each match's position.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
    )

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(part["match"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(part["value"] >= least, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda acc: acc["spans"])).otherwise(
        F.expr(NO_SPANS)
    )


def base_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_found(text, k, *pattern[1:]) for k, pattern in enumerate(PATTERNS)]))


def _bigrams(word: Column) -> Column:
    """Class-pair numbers of the neighbouring characters of a word, each character classed once."""
    kind = lambda c: F.coalesce(F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)), F.lit(CLASSES)) - 1
    kinds = F.transform(F.split(word, ""), kind)
    # Inside the lambda, the classes are a value that is computed already.
    pairs = lambda own: F.zip_with(own, F.slice(own, 2, F.size(own)), lambda a, b: a * CLASSES + b)
    return F.filter(F.element_at(F.transform(F.array(kinds), pairs), 1), lambda pair: pair.isNotNull())


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of character classes.

    ``samples`` has columns word and is_secret. Pairs are counted on the
    cluster over all samples; at most 63 x 63 counts per model reach the driver.
    """
    pairs = (
        samples.where(F.length("word") > 1)
        .select("is_secret", F.explode(_bigrams(F.col("word"))).alias("pair"))
        .groupBy("is_secret", "pair")
        .count()
    )
    counts = {(r["is_secret"], r["pair"]): r["count"] for r in pairs.collect()}
    classes = range(CLASSES)
    follows = {}  # share of each class, for pairs that the samples hold rarely
    for label in (True, False):
        seen = [1 + sum(counts.get((label, a * CLASSES + b), 0) for a in classes) for b in classes]
        follows[label] = [n / sum(seen) for n in seen]
    ratios = []
    for a in classes:
        row = {label: sum(counts.get((label, a * CLASSES + b), 0) for b in classes) for label in (True, False)}
        for b in classes:
            chance = [
                (counts.get((label, a * CLASSES + b), 0) + PRIOR * follows[label][b]) / (row[label] + PRIOR)
                for label in (True, False)
            ]
            ratios.append(math.log(chance[0] / chance[1]))
    return ratios


def labelled_words() -> list[tuple[str, bool]]:
    """Training samples (word, is_secret): made-up keys of each usual alphabet, and made-up ordinary identifiers.

    They are the same in every run, so an identifier is judged alike in every corpus.
    """
    draw = random.Random(1)
    keys = ["".join(draw.choices(letters, k=40)) for letters in KEY_ALPHABETS for _ in range(600)]
    names = []
    for _ in range(6000):
        words = draw.choices(NAME_WORDS, k=draw.randint(2, 5))
        style = draw.choice((str.lower, str.lower, str.lower, str.capitalize, str.upper))
        day = f"{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
        number = draw.choice((str(draw.randint(0, 99)), str(draw.randint(1990, 2039)), day))
        words.insert(draw.randint(1, len(words)), number)
        names.append(draw.choice(("_", "_", "-", "-", "/", "")).join(map(style, words)))
    rulers = [mark * 40 for mark in "-=_+/0"]
    return [(word, True) for word in keys] + [(word, False) for word in names + rulers * 5]


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    samples: DataFrame | None = None,
    min_ratio: float = 0.5,
    spans_column: str = "secret_spans",
) -> DataFrame:
    """Add ``spans_column``: array of (start, kind, end), kinds numbered as in ``KINDS``.

    ``samples`` (word, is_secret) trains the models, by default
    ``labelled_words``. ``min_ratio`` is the least
    mean log-likelihood ratio per character pair for a model span.
    """
    if samples is None:
        samples = docs.sparkSession.createDataFrame(labelled_words(), "word string, is_secret boolean")
    ratios = train_models(samples)
    table = F.from_json(F.lit(json.dumps([round(r, 6) for r in ratios])), "array<double>")
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Spans and words of the identifiers, in the order in which they stand.
    others = F.arrays_zip(
        _found(text, len(PATTERNS), IDENTIFIER, 0, 20).alias("span"),
        F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)).alias("word"),
    )

    def judged(found: Column) -> Column:
        """All spans, given those of the patterns and the identifiers."""

        def random(other: Column) -> Column:
            span = other["span"]
            total = F.aggregate(_bigrams(other["word"]), F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))
            apart = ~F.exists(found["base"], lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
            return apart & (total > min_ratio * (F.length(other["word"]) - 1))

        return F.array_sort(F.concat(found["base"], F.filter(found["others"], random)["span"]))

    found = F.array(F.struct(base_spans(F.col(text_column)).alias("base"), others.alias("others")))
    return docs.withColumn(spans_column, F.element_at(F.transform(found, judged), 1))


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mark``; other texts stay as they are."""
    spans = "redacted_spans"
    while spans in docs.columns:
        spans += "_"
    found = scan_secrets(docs, text_column, spans_column=spans, **options)
    text = F.col(text_column)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        out = F.when(span["start"] >= acc["at"], F.concat(acc["out"], between, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate(
        spans, begin, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    )
    return found.withColumn(text_column, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)


def _listed(spans: Column) -> Column:
    name = lambda span: F.get(F.array(*[F.lit(k) for k in KINDS]), span["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{pattern[0]}") for k, pattern in enumerate(PATTERNS)],
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
