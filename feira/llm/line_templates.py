"""Lines that follow a template which recurs across documents, found with a log-template tree.

The tree has a fixed depth: a line goes down by its number of words and by its
leading words; words with digits count as variable.  Equal lines of a leaf that
enough documents have are templates of their own.  The others branch by the
word that most lines of the leaf share with them, and the lines of a branch
vote on the word at each place.  Places where no word has a majority are
variable fields, the others make up the template.  Lines that agree with the
template follow it, and a template that enough documents follow is
boilerplate.  Copies of a document count as one, so text is not boilerplate
for having been copied whole.  All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.copies import copied_texts, text_identity
from feira.session import materialize_once
from feira.sources.tables import table_path

LEADING = 3  # leading words that a line is sorted by; a line with fewer is sorted by all it has
TELLING = 0.3  # least share of words without digits in a line whose words with digits are variable
FIXED = 0.5  # least share of fixed places after the leading words, so that prose is no template
SENT = 1_000_000  # leaves that are sent to all workers; more of them are joined by a shuffle
PART = 2_000  # lines of a leaf, about, that are compared with its template in one task


def template_lines(documents: DataFrame, *, text: str = "text",
                   min_documents: int = 10, agreement: float = 0.7) -> DataFrame:
    """Lines that follow a template of at least ``min_documents`` documents.

    A line follows the template of its branch if it has at least the share
    ``agreement`` of the words at the template's fixed places; what stands in
    variable places does not matter.  Documents that are
    copies of one another, but for a few words, count as one.  Returns
    ``identity`` (a hash of the document's text), ``line`` (from 0), ``n_words`` and
    ``template`` (a number for each template).
    """
    split = F.array_remove(F.split("content", r"\s+"), "")
    masked = F.transform("words", lambda x: F.when(x.rlike("[0-9]"), "*").otherwise(x))
    telling = F.size(F.filter(masked, lambda x: x != "*")) >= TELLING * F.size("words")
    # The identity comes first, or it would be hashed again for every line.
    lines = documents.select(text_identity(text).alias("identity"), F.split(F.col(text), "\n").alias("lines")).select(
        "identity", F.posexplode("lines").alias("line", "content")).where(
        F.col("content").rlike(r"\S")).select("identity", "line", "content", split.alias("words")).select(
        "identity", "line", F.when(F.col("content").rlike("[0-9]") & telling, masked).otherwise(
            F.col("words")).alias("words")).select(
        "identity", "line", F.xxhash64(F.size("words"), F.slice("words", 1, LEADING)).alias("leaf"), "words")
    common = materialize_once(lines.groupBy("leaf", "identity").agg(F.lit(1)).groupBy("leaf").count().where(
        F.col("count") >= min_documents).select("leaf"))
    if common.count() <= SENT:
        common = F.broadcast(common)  # or all lines are shuffled to find the few that have company
    met = materialize_once(lines.join(common, "leaf").withColumn(
        "words", F.transform("words", lambda x: F.hash(x))).withColumn("template", F.xxhash64("leaf", "words")))
    copies = copied_texts(documents, text=text)
    forms = materialize_once(_recurring(met, copies, min_documents))
    rest = met.join(forms, "template", "left_anti").select("identity", "line", "leaf", "words").distinct()
    following = _following(_branches(materialize_once(rest)), agreement)
    columns = ["identity", "line", F.size("words").alias("n_words"), "template"]
    return met.join(forms, "template").select(*columns).unionAll(
        following.join(_recurring(following, copies, min_documents), "template").select(*columns))


def _recurring(lines: DataFrame, copies: DataFrame, min_documents: int) -> DataFrame:
    """Each ``template`` whose lines stand in enough documents that are no copies of one another."""
    return lines.select("template", "identity").distinct().join(copies, "identity", "left").select(
        "template", F.coalesce("original", "identity").alias("original")).distinct().groupBy(
        "template").count().where(F.col("count") >= min_documents).select("template")


def _branches(lines: DataFrame) -> DataFrame:
    """Lines parted by the word after the leading ones that most lines of the leaf have at its place.

    A branch may hold a large share of all lines, so they are dealt over parts of it.
    """
    places = lines.select("identity", "line", "leaf", F.posexplode("words").alias("place", "word")).where(
        (F.col("place") >= LEADING) & (F.col("word") != F.hash(F.lit("*"))))
    votes = places.groupBy("leaf", "place", "word").agg(F.count("*").alias("n"))
    strongest = places.join(votes, ["leaf", "place", "word"]).groupBy("identity", "line").agg(
        F.max(F.struct("n", "place", "word")).alias("best"))
    part = F.pmod(F.xxhash64("identity", "line"), F.ceil(F.col("best.n") / PART)).cast("int")
    return materialize_once(lines.join(strongest, ["identity", "line"]).select(
        "identity", "line", "words", F.xxhash64("leaf", "best.place", "best.word").alias("template"),
        part.alias("part")))


def _following(lines: DataFrame, agreement: float) -> DataFrame:
    """Lines that agree with the template that their branch votes for."""
    votes = lines.select("template", F.posexplode("words").alias("place", "word")).groupBy(
        "template", "place", "word").count()
    fields = votes.groupBy("template", "place").agg(
        F.max_by("word", F.struct("count", "word")).alias("word"), F.max("count").alias("most"),
        F.sum("count").alias("all"))
    word = F.when((F.col("place") >= LEADING) & (F.col("most") * 2 > F.col("all")), F.col("word"))
    templates = fields.groupBy("template").agg(
        F.array_sort(F.collect_list(F.struct("place", word.alias("word")))).alias("fields"),
        F.count(word).alias("fixed"), F.count("*").alias("n_words")).where(
        F.col("fixed") >= FIXED * (F.col("n_words") - LEADING))
    same = F.zip_with("words", "fields", lambda a, b: F.coalesce(a == b["word"], F.lit(False)))
    parts = lines.select("template", "part").distinct()
    return lines.join(parts.join(templates, "template"), ["template", "part"]).where(
        F.size(F.filter(same, lambda x: x)) >= agreement * F.col("fixed")).select(
        "identity", "line", "words", "template")


def drop_template_lines(documents: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """Documents without the lines that follow a recurring template.

    No document is dropped: one that holds nothing else keeps an empty text.
    Null and empty texts and all other columns stay as they are.
    """
    found = template_lines(documents, text=text, **options)
    drops = found.groupBy("identity").agg(F.collect_set("line").alias("_lines"))
    joined = documents.withColumn("_identity", text_identity(text)).join(
        drops, F.col("_identity") == F.col("identity"), "left")
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda x, i: ~F.array_contains("_lines", i)), "\n")
    cleaned = F.when(F.col("_lines").isNotNull(), kept).otherwise(F.col(text))
    return joined.select(*(cleaned.alias(c) if c == text else documents[c] for c in documents.columns))


def cleaned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    return drop_template_lines(spark.read.parquet(table_path(source_dir, "documents")))
