"""Scan texts for secrets, and remove false positives with a random forest.

Candidates are values assigned to a credential's name, passwords in addresses, private key
blocks, and long runs of letters and digits, alone or joined by ``/`` and ``.``.  Each gets
features from its own characters (length, shares and changes of character class, words of
the language in it), from whether it is part of a path or address, and from its neighbouring
words.  A random forest trained from labelled findings then separates secrets from the rest.

Everything is built from SQL expressions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from deckmart.llm.staging import staged, whole_text

#: Findings of each label that the forest is trained on.
TRAINING_ROWS = 5000

#: Characters of a candidate's surroundings that are kept.
CONTEXT = 160

_BLANK = r"[\x20\x09-\x0D]+"
_KEY_WORD = (r"(?i:token|secret|passw|passphrase|passcode|pass(?![a-z])|pwd|credential|auth(?!ors?(?![a-z]))"
             r"|(?:api|access|private|account|signing|encryption).?key)")
_KEY_BLOCK = (r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY[A-Z ]{0,10}-----"
              r"(?:(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]{0,60}-----)?+")
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,100}:)[^\s/\"'<>]+(?=@)"
# what stands between a name and its value; its end is checked first, as most words have none
_SIGN = r"(?:[:=]{1,2}>?|>)\s{0,8}[\\\"'`]{0,3}(?:(?i:bearer|basic|token)\s{1,3})?"
_SIGN_END = r"(?<=[\s:=>\"'`])(?<=[:=>\"'`]|[:=>]\s{1,8}|(?i:bearer|basic|token)\s{1,3})"
_ASSIGNED = rf"{_SIGN_END}(?<={_KEY_WORD}[\w-]{{0,40}}[\\\"'`\])]{{0,4}}\s{{0,8}}{_SIGN})"
_VALUE = (r"(?![\s:=>\"'`\\]|(?i:bearer|basic|token)\s)(?:"
          r"(?<=\\\")[^\"\\\r\n]++(?=\\\")"
          r"|(?<=\")(?:[^\"\\\r\n]|\\[^\r\n])++(?=\")"
          r"|(?<=')(?:[^'\\\r\n]|\\[^\r\n])++(?=')"
          r"|(?:(?![&;,]\w{1,40}=|[,;.)\]}]{0,3}(?:\s|\z)|[\"'`<])\S)++)")
_RUN = r"(?<![A-Za-z0-9_+-])(?=[_+-]*[A-Za-z0-9])[A-Za-z0-9_+-]{16,}"
_JOINED = (r"(?<![A-Za-z0-9_+/.-])(?=[_+/.-]*[A-Za-z0-9])"
           r"[A-Za-z0-9_+/.-]{15,}(?<=[A-Za-z0-9_+/-])={0,2}")
_CANDIDATE = f"{_KEY_BLOCK}|{_URL_PASSWORD}|{_ASSIGNED}{_VALUE}|{_JOINED}"
# an address, a folder named in small letters, or a file or host ending
_PATH = r"://|\\|@|www\.|(?:^|[\"'(=])[.~]{0,2}/|/[a-z_-]{2,}/|[a-z0-9]\.[a-z]{2,4}(?:[/:\"')]|$)"
# a single word as in prose, or something that only stands for a value
_PLAIN = r"^(?:[A-Za-z]?[a-z]*|[$%<{].*|[*.xX_-]+|(?i:null|none|nil|true|false|undefined))$"
#: Stands for a candidate's start while words are counted.
_MARK = "\x01"
FEATURES = ["length", "digits", "uppers", "vowels", "changes", "distinct", "dictionary",
            "in_path", "assigned", "quoted", "near_key", "near_words", "plain", "own_form"]


def _share(text: Column, kept: str) -> Column:
    """Share of a text's characters that are in the character class ``kept``."""
    return F.char_length(F.regexp_replace(text, f"[^{kept}]", "")) / F.char_length(text)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, word, finding, lead, after): every candidate with its surroundings.

    ``word`` is the place of the candidate's start among the blank-separated words of the
    whole text.  ``lead`` has up to two words before that one and its part before the
    candidate.  Long runs within a longer candidate are candidates of their own.  A value
    without quotes ends at a blank.
    """
    text = F.col("text")
    cut = (docs.select("doc_id", whole_text(text).alias("text")).filter(text.rlike(_CANDIDATE))
           .select("doc_id", F.regexp_extract_all("text", F.lit(_CANDIDATE), F.lit(0)).alias("found"),
                   F.split("text", _CANDIDATE, -1).alias("gaps")))
    marked = F.array_join(F.zip_with("gaps", "found", lambda gap, finding: F.concat(
        F.translate(gap, _MARK, "?"),
        F.coalesce(F.concat(F.lit(_MARK), F.translate(finding, _MARK, "?")), F.lit("")))), "")
    places = F.flatten(F.transform(F.split(marked, _BLANK), lambda word, k: F.array_repeat(
        k, F.char_length(word) - F.char_length(F.translate(word, _MARK, "")))))
    size = F.lit(CONTEXT)
    ends = F.transform("gaps", lambda gap: F.right(gap, size))
    starts = F.transform("gaps", lambda gap: F.left(gap, size))
    earlier = F.concat(F.array(F.lit("")), F.transform("found", lambda f: F.right(f, size)))
    rows = cut.select("doc_id", F.explode(F.arrays_zip(
        F.col("found").alias("finding"), places.alias("word"), ends.alias("before"),
        F.slice(starts, F.lit(2), F.size("gaps")).alias("after"), earlier.alias("earlier"))).alias("c"))
    rows = rows.select("doc_id", "c.*").filter("finding is not null")
    parts = F.when(F.col("finding").startswith("-----BEGIN "), F.array()).otherwise(F.filter(
        F.regexp_extract_all("finding", F.lit(_RUN), F.lit(0)), lambda part: part != F.col("finding")))
    rows = rows.select("*", F.explode(F.concat(F.array("finding"), parts)).alias("part"))
    skipped = F.expr("substring_index(finding, part, 1)")
    return rows.select(
        "doc_id", (F.col("word") + F.size(F.split(skipped, _BLANK, -1)) - 1).alias("word"),
        F.col("part").alias("finding"),
        F.regexp_extract(F.right(F.concat("earlier", "before", skipped), size),
                         r"(?:\S+\s+){0,2}\S*\z", 0).alias("lead"),
        F.left(F.concat(F.expr("substr(finding, char_length(part) + char_length("
                               "substring_index(finding, part, 1)) + 1)"), "after"), size).alias("after"))


def with_features(found: DataFrame) -> DataFrame:
    """Add the numeric columns ``FEATURES`` to candidates."""
    text = F.col("finding")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        text, "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a")
    runs = F.regexp_replace(kinds, r"(.)\1+", "$1")
    # letters in groups of four or more with a vowel read like words, not like random text
    wordlike = F.regexp_replace(F.lower(text), r"(?=[a-z]*[aeiou])[a-z]{4,}", "")
    lead = F.col("lead")
    around = F.concat(F.regexp_extract("lead", r"\S*\z", 0), F.left(text, F.lit(CONTEXT)),
                      F.regexp_extract("after", r"^\S*", 0))
    url_password = lead.rlike(r"://[^\s/:@]*:\z") & F.col("after").startswith("@")
    return found.select(
        "*", F.char_length(text).cast("double").alias("length"), _share(text, "0-9").alias("digits"),
        _share(text, "A-Z").alias("uppers"), _share(text, "aeiouAEIOU").alias("vowels"),
        (F.char_length(runs) / F.char_length(text)).alias("changes"),
        (F.size(F.array_distinct(F.split(text, ""))) / F.char_length(text)).alias("distinct"),
        (1 - F.char_length(wordlike) / F.char_length(text)).alias("dictionary"),
        around.rlike(_PATH).cast("double").alias("in_path"),
        lead.rlike(rf"{_SIGN}\z").cast("double").alias("assigned"),
        lead.rlike(r"[\"'`]\z").cast("double").alias("quoted"),
        lead.rlike(_KEY_WORD).cast("double").alias("near_key"),
        F.concat_ws(" ", "lead", "after").rlike(r"[a-z]{3,}").cast("double").alias("near_words"),
        text.rlike(_PLAIN).cast("double").alias("plain"),
        (url_password | text.startswith("-----BEGIN ")).cast("double").alias("own_form"))


def rule_labels(found: DataFrame) -> DataFrame:
    """Label findings by how they are written, for tables without reviewed findings.

    A mixed value assigned to a credential's name is a secret, and so are private key blocks
    and passwords in addresses.  A value of digits only, a plain word or a stand-in such as
    ``${NAME}`` without quotes, or one in a path or address, is not.  Other findings stay
    unlabelled.
    """
    named = (F.col("assigned") == 1) & (F.col("near_key") == 1)
    secret = (F.col("own_form") == 1) | (named & (F.col("digits") < 1) & (F.col("plain") == 0))
    other = (F.col("digits") == 1) | (F.col("in_path") == 1) | (
        (F.col("plain") == 1) & (F.col("quoted") == 0)) | (
        (F.col("assigned") == 0) & (F.col("near_key") == 0))
    return found.withColumn("label", F.when(secret, 1.0).when(other, 0.0)).filter("label is not null")


def train_forest(labelled: DataFrame, rows: int = TRAINING_ROWS,
                 trees: int = 20) -> RandomForestClassificationModel | None:
    """Fit on at most ``rows`` findings of each label; None unless both labels occur."""
    order = [F.xxhash64("finding"), F.col("finding"), F.col("doc_id"), F.col("word")]
    sample = staged(labelled.filter("label = 1").orderBy(*order).limit(rows).unionByName(
        labelled.filter("label = 0").orderBy(*order).limit(rows)).select("label", *FEATURES), "secrets-sample")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=11, featuresCol="features").fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample))


def secrets_report(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per candidate: where it is, its SHA-256, and how likely it is a secret.

    ``labelled`` has the columns of ``with_features`` and a ``label``; without it, labels
    come from ``rule_labels``.  Null and empty texts have no candidates.  Repeated rows give
    repeated findings.  Without findings of both labels, the score is null.
    """
    found = staged(with_features(candidates(docs)), "secrets-found")
    forest = train_forest(rule_labels(found) if labelled is None else labelled)
    score = F.lit(None).cast("double")
    if forest is not None:
        found = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
        score = vector_to_array("probability")[1]
    return found.select("doc_id", "word", F.char_length("finding").alias("n_chars"),
                        F.sha2(F.col("finding").cast("binary"), 256).alias("finding_sha256"),
                        score.alias("score"), (score >= 0.5).alias("is_secret"))
