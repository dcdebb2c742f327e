"""Line-first quality rules, as built-in column expressions.

Every line of a document is judged on its own: by its punctuation, as
navigation, and as boilerplate. Failing lines are removed. A document that loses
too much of its text this way is rejected, and so is one that is too short or
repeats itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
MAX_LOST_SHARE = 0.3
# Symbols where prose, headings, prices and code have them: before a heading, at a number, between words.
USUAL_SYMBOLS = r"^\s*[#>*]+\s|[$#]\d|\d\s?%|\w&\w|\s&{1,2}\s|\s\|\|\s|\s[<>]\s|\*\*?\w[^*]*\*\*?"
# Shares of a line's characters.
MAX_SYMBOL_SHARE = 0.05
MAX_SHOUTED_SHARE = 0.05
# A notice is a sentence or two around its phrases; longer lines merely mention them.
MIN_NOTICE_SHARE = 0.1

# Lines that are nothing but a menu entry or a button.
ENTRIES = ["home", "menu", "login", "log in", "sign in", "sign up", "search", "next", "previous", "back to top", "skip to content", "read more",
           "click here", "share this", "site map", "accept all cookies", "accept cookies", "reject all", "cookie settings", "all rights reserved",
           "share on facebook", "share on twitter", "share on linkedin", "impressum", "datenschutz", "datenschutzerklärung", "startseite",
           "alle cookies akzeptieren", "weiterlesen", "mehr lesen", "anmelden", "accueil", "mentions légales", "lire la suite", "se connecter",
           "tout accepter", "politique de confidentialité", "plan du site", "inicio", "aviso legal", "leer más", "iniciar sesión",
           "aceptar todas las cookies", "política de privacidad", "mapa del sitio"]
# Words that are a menu where three or more stand together and nothing else does.
MENU_WORDS = ["home", "about", "us", "contact", "products", "services", "news", "blog", "faq", "help", "support", "shop", "cart", "account", "login",
              "register", "search", "careers", "privacy", "terms", "sitemap", "startseite", "über", "uns", "kontakt", "produkte", "aktuelles",
              "hilfe", "warenkorb", "accueil", "propos", "produits", "actualités", "aide", "panier", "inicio", "nosotros", "contacto",
              "productos", "noticias", "ayuda", "carrito"]
NAVIGATION = rf"(?iu)^[^\p{{L}}]*({'|'.join(ENTRIES)})[^\p{{L}}]*$"
MENU = rf"(?iu)^[^\p{{L}}]*(({'|'.join(MENU_WORDS)})([^\p{{L}}]+|$)){{3,}}$"
# Phrases that only notices hold.
BOILERPLATE = ["cookie policy", "privacy policy", "terms of use", "terms of service", "enable javascript",
               "subscribe to our newsletter", "lorem ipsum"]
# How placeholder text begins, of any length.
PLACEHOLDER = r"^\W*lorem ipsum dolor"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of ``text``: what stands between ASCII white space."""
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(words: Column, width: int = 5) -> Column:
    """Number of words that lie in a window of ``width`` words found twice or more."""
    def windows(all_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_words) - (width - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(all_words, i, width)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.when(i == 0, width).otherwise(
            F.least(F.lit(width), start - F.get(starts, i - 1))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def twice(ordered: Column) -> Column:
        same = lambda item, i: item["hash"] == F.get(ordered, i)["hash"]
        kept = F.transform(ordered, lambda item, i: F.when(
            F.coalesce(same(item, i - 1), F.lit(False)) | F.coalesce(same(item, i + 1), F.lit(False)), item["start"]))
        return F.sort_array(F.filter(kept, lambda start: start.isNotNull()))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(placed), lambda ordered: let(twice(ordered), covered)))

    return let(words, lambda w: F.when(F.size(w) < width, F.lit(0).cast("long")).otherwise(let(windows(w), count)))


def is_notice(low: Column) -> Column:
    """Whether a lower-case line is boilerplate: its phrases make up a good part of it, or it is placeholder text."""
    phrases = reduce(Column.__add__, [F.length(low) - F.length(F.replace(low, F.lit(x), F.lit(""))) for x in BOILERPLATE])
    return F.when(reduce(Column.__or__, [F.contains(low, F.lit(x)) for x in BOILERPLATE]),
                  (phrases >= F.length(low) * MIN_NOTICE_SHARE) | low.rlike(PLACEHOLDER)).otherwise(False)


def line_passes(line: Column) -> Column:
    """Whether a line stays: its punctuation is that of prose, and it is neither navigation nor boilerplate."""
    size = F.length(line)
    stray = F.regexp_count(F.regexp_replace(line, USUAL_SYMBOLS, " "), F.lit(SYMBOLS))
    symbols = F.when(line.rlike(SYMBOLS), stray).otherwise(0)
    shouted = size - F.length(F.replace(line, F.lit("!!"), F.lit("")))
    notice = let(F.lower(line), is_notice)
    return (((symbols < 2) | (symbols <= size * MAX_SYMBOL_SHARE)) & (shouted <= size * MAX_SHOUTED_SHARE)
            & ~((size <= 80) & (line.rlike(NAVIGATION) | line.rlike(MENU))) & ~notice)


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: doc_id), the measures of each text, the verdict and the cleaned text.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words describe the
    whole text. ``base_failed`` rejects short and repetitive texts. ``lost_share``
    is the share of characters that went with removed lines, and ``kept`` the verdict.
    A null text counts as empty; it has no words and is rejected. Blank lines
    stay. Repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def measured(body: Column, words: Column, lines: Column) -> Column:
        worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(worded, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.length(body).alias("size"),
            F.array_join(F.filter(lines, line_passes), "\n").alias("cleaned"))

    measures = let(text, lambda body: let(word_array(body), lambda words: let(
        F.split(body, "\n"), lambda lines: measured(body, words, lines))))
    row = docs.select(*(keep or ["doc_id"]), F.explode(F.array(measures)).alias("_m"))
    failed = (F.col("_m.n_words") < MIN_WORDS) | (
        F.col("_m.n_repeat_words") > F.col("_m.n_words") * MAX_REPEATED_SHARE)
    lost = F.when(F.col("_m.size") > 0, 1 - F.length("_m.cleaned") / F.col("_m.size")).otherwise(0.0)
    return (row.select("*", failed.alias("_failed"), lost.alias("_lost"))
            .select(*(keep or ["doc_id"]), "_m.n_words", "_m.word_chars", "_m.n_symbols", "_m.n_dup_lines",
                    "_m.n_repeat_words", F.col("_failed").alias("base_failed"),
                    (~F.col("_failed") & (F.col("_lost") <= MAX_LOST_SHARE)).alias("kept"),
                    F.col("_lost").alias("lost_share"), "_m.cleaned"))


def clean(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns and without the lines that fail.

    Columns named like a measure keep their own values.
    """
    own = F.struct(*[name for name in docs.columns if name != "text"])
    kept = judge(docs.select("text", own.alias("own")), keep=["own"]).where("kept")
    return kept.select(*[F.col("cleaned").alias(name) if name == "text" else F.col("own").getField(name).alias(name)
                         for name in docs.columns])
