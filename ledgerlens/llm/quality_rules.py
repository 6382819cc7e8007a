"""Rule-based quality filter: does a text's character and word use look like its language?

All columns are Spark SQL expressions.  After a base test on length and
repetition, two histograms of each document are compared with the pooled ones
of the corpus's languages by Jensen-Shannon distance: its characters by class
(upper-case letters, digits, sentence punctuation, other symbols, white space,
the rest) and its use of common words.  The nearest language counts.  Texts in
a language without a word list are compared by their characters only.  Short
texts have unsteady histograms, so each comparison has a minimum length below
which it is not made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored

#: The most frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "en": "the of and a to in is you that it he was for on are with as his they at be this from or",
    "es": "de la que el en y a los del se las por un para con no una su al lo como",
    "fr": "de la le et les des en un une du est que qui dans pour par sur au avec ne pas",
}
_SENTENCE = r".,;:!?()\\-\\x22\\x27"
CHARACTER_CLASSES = (r"\\p{Lu}", r"\\p{Nd}", _SENTENCE, rf"\\p{{S}}\\p{{P}}&&[^{_SENTENCE}]", r"\\s")
MIN_CHARACTERS, MIN_WORDS = 100, 100
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.18, 0.3

_WORD = r"[^\\x20\\x09-\\x0D]+"
_LISTED = f"lang IN ({', '.join(repr(lang) for lang in COMMON_WORDS)})"
_LIST = sorted({w for words in COMMON_WORDS.values() for w in words.split()})


def _only(characters: str) -> str:
    return f"length(regexp_replace(text, '[^{characters}]+', ''))"


def _distance(p: str, q: str) -> str:
    """Jensen-Shannon distance (square root of the divergence in bits) of two arrays that each sum to one."""
    half = "CASE WHEN x > 0 THEN x * log2(2 * x / (x + y)) ELSE 0 END + CASE WHEN y > 0 THEN y * log2(2 * y / (x + y)) ELSE 0 END"
    return f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (x, y) -> {half}), 0D, (s, d) -> s + d) / 2))"


def _shares(counts: str) -> str:
    total = f"aggregate({counts}, 0L, (s, n) -> s + n)"
    return f"transform(array({total}), t -> transform({counts}, n -> n / greatest(t, 1L)))[0]"


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text, and its histograms ``characters`` and ``common``.

    ``n_repeat_words`` counts the words that lie in a five-word sequence found
    at least twice in the text.  Texts without such a sequence, most of them,
    are settled by comparing the number of sequences with that of different ones.
    """
    listed = ", ".join(f"'{w}'" for w in _LIST)
    words = (docs.selectExpr("doc_id", "lang", "coalesce(text, '') AS text")
             .selectExpr("*", f"regexp_extract_all(text, '{_WORD}', 0) AS words",
                         r"filter(split(text, '\\n', -1), l -> l RLIKE '[^\\x20\\x09-\\x0D]') AS lines"))
    sequences = words.selectExpr(
        "doc_id", "lang", "CAST(size(words) AS BIGINT) AS n_words", "CAST(length(text) AS BIGINT) AS n_chars",
        r"CAST(length(regexp_replace(text, '[\\x20\\x09-\\x0D]+', '')) AS BIGINT) AS word_chars",
        f"CAST({_only('#*$%&|<>')} AS BIGINT) AS n_symbols",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        f"array({', '.join(f'CAST({_only(c)} AS BIGINT)' for c in CHARACTER_CLASSES)}) AS classes",
        f"filter(transform(words, w -> lower(w)), w -> w IN ({listed})) AS hits",
        """CASE WHEN size(words) < 6 THEN array() ELSE transform(slice(words, 1, size(words) - 4),
           (w, i) -> xxhash64(w, words[i + 1], words[i + 2], words[i + 3], words[i + 4])) END AS sequences""")
    again = sequences.selectExpr(
        "*", """CASE WHEN size(array_distinct(sequences)) < size(sequences)
                THEN array_sort(transform(sequences, (s, i) -> named_struct('s', s, 'i', i))) END AS ordered""").drop("sequences")
    places = again.selectExpr(
        "*", """array_sort(transform(filter(transform(ordered, (o, k) -> named_struct('i', o.i, 'twice',
                  coalesce(get(ordered, k - 1).s = o.s, false) OR coalesce(get(ordered, k + 1).s = o.s, false))),
                o -> o.twice), o -> o.i)) AS places""").drop("ordered")
    repeats = """coalesce(aggregate(places, named_struct('last', -5, 'n', 0L),
                   (a, p) -> named_struct('last', p, 'n', a.n + least(5, p - a.last)), a -> a.n), 0L)"""
    return places.selectExpr(
        "doc_id", "lang", "n_words", "n_chars", "word_chars", "n_symbols", "n_dup_lines", f"{repeats} AS n_repeat_words",
        "concat(classes, array(n_chars - aggregate(classes, 0L, (s, n) -> s + n))) AS characters",
        f"""concat(transform(array({listed}), c -> CAST(size(hits) - size(array_remove(hits, c)) AS BIGINT)),
                   array(n_words - size(hits))) AS common""")


def language_references(measures: DataFrame) -> DataFrame:
    """One row: the typical histograms of every language, over its texts that pass the base test.

    Those of common words are taken only of languages with a word list.

    Typical is the median share of each class and the mean share of each word,
    so that a minority of odd texts does not shift the character classes.
    """
    def each(name: str, size: int, take: str) -> str:
        return f"array({', '.join(take.format(f'{name}[{k}]') for k in range(size))})"

    by_language = (measures.where("lang IS NOT NULL AND NOT base_failed")
                   .selectExpr("lang", f"{_shares('characters')} AS characters", f"{_shares('common')} AS common")
                   .groupBy("lang").agg(
                       F.expr(each("characters", len(CHARACTER_CLASSES) + 1, "percentile_approx({}, 0.5)")).alias("characters"),
                       F.expr(each("common", len(_LIST) + 1, "avg({})")).alias("common")))
    scaled = "transform({0}, x -> x / aggregate({0}, 0D, (s, y) -> s + y)) AS {0}"
    return by_language.selectExpr("lang", scaled.format("characters"), scaled.format("common")).agg(
        F.collect_list("characters").alias("ref_characters"), F.expr(f"collect_list(CASE WHEN {_LISTED} THEN common END)").alias("ref_common"))


def judge_quality(docs: DataFrame, max_character_distance: float = MAX_CHARACTER_DISTANCE,
                  max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """One row per document with its counts, base_failed, both distances and the verdict ``kept``.

    Needs doc_id, text and lang; other columns are ignored and repeated rows
    judged alike.  base_failed: fewer than ten words, so null and empty texts
    too, or over a fifth of the words in repeated sequences.  A distance is
    null, and not held against the text, when the text is too short for it, its
    language has no word list, or the corpus has no reference.
    """
    measures = stored(text_measures(docs).withColumn(
        "base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")), "text-measures")

    def nearest(name: str) -> str:
        return f"array_min(transform(ref_{name}, r -> {_distance('own_' + name, 'r')}))"

    return (measures.selectExpr("*", f"{_shares('characters')} AS own_characters", f"{_shares('common')} AS own_common")
            .crossJoin(F.broadcast(language_references(measures)))
            .selectExpr("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        f"CASE WHEN n_chars >= {MIN_CHARACTERS} THEN {nearest('characters')} END AS character_distance",
                        f"CASE WHEN n_words >= {MIN_WORDS} AND coalesce({_LISTED}, true) THEN {nearest('common')} END AS word_distance")
            .selectExpr("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        f"NOT base_failed AND coalesce(character_distance <= {max_character_distance}, true)"
                        f" AND coalesce(word_distance <= {max_word_distance}, true) AS kept",
                        "character_distance", "word_distance"))
