"""Chat formatting in windows of a token budget.

A conversation becomes one or more windows.  Prefix sums of the turns' tokens
decide where a window ends, always between two turns.  Each window opens with
the system turn and the last turns before it, as far as the history budget
goes; those are repeated for context and carry no loss.  Every assistant text
is a target exactly once.  All of it is DataFrame code.

A turn reads ``<|start|>role``, a line break, the text and ``<|end|>`` with a
line break.  Control strings inside a role or text get a backslash after their
first character (and one more if they have some already), so they never act as
control strings and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024  # tokens of a window
HISTORY = 256  # tokens of earlier turns that a window repeats
_TURN_TOKENS = 4  # tokens of a turn's own marks

START, END, BREAK = "<|start|>", "<|end|>\n", "<|break|>"
# What follows the first character of control strings in common chat templates.
_CONTROL = r"(?=\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Text in which control strings have lost their effect."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks of a text, with the marks of its turn."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")) + _TURN_TOKENS


def chat_windows(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text", budget: int = BUDGET,
                 history: int = HISTORY) -> DataFrame:
    """One row for each window of each conversation.

    Returns the conversation's key, ``window`` (from 1), ``formatted``,
    ``repeated`` (how many turns at its beginning are repeated) and ``targets``
    (first character and the one after the last of every text that carries
    loss).

    The system turn comes out of the budget first.  Of the rest a share of
    ``history / budget`` goes to repeated turns, and fewer are repeated before a
    long turn.  A window exceeds the budget only where the system turn and one
    other turn are too long together; it then holds just these.

    Turns are ordered by ``turn``, then role and text.  A null role or
    text is empty; rows without a key form a conversation; repeated rows are
    turns of their own.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    numbered = rows.withColumn("n", F.row_number().over(order)).withColumn("tokens", count_tokens(F.col("text")))
    piece = F.struct(
        "n", F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)),
                      F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("target"))
    by_n = Window.partitionBy("conversation").orderBy("n")
    is_system = (F.col("n") == 1) & (F.col("role") == "system")
    placed = (numbered.withColumn("piece", piece)
              .withColumn("system", F.first(F.when(is_system, F.struct("piece", "tokens"))).over(by_n))
              .withColumn("before", F.sum("tokens").over(by_n) - F.col("tokens")))
    # Turns that start in the same half of the room fit in together; longer ones stand alone.
    left = F.greatest(F.lit(budget) - F.coalesce("system.tokens", F.lit(0)), F.lit(0))
    room = left - F.floor(left * history / budget)
    half = F.greatest(F.floor(room / 2), F.lit(1))
    long = F.col("tokens") > half
    part = F.floor(F.col("before") / half)
    opens = (F.lag(part).over(by_n) != part) | long | F.lag(long).over(by_n)
    windows = (placed.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
               .withColumn("window", F.sum("opens").over(by_n))
               .withColumn("earlier", F.when(F.col("opens") == 1, F.collect_list(F.when(~is_system, F.struct("before", "piece"))).over(
                   Window.partitionBy("conversation").orderBy("before").rangeBetween(-history, -1)))))
    gathered = windows.groupBy("conversation", "window").agg(
        F.array_sort(F.collect_list("piece")).alias("own"),
        F.max_by(F.struct("earlier", "system", "before", left.alias("left")), "opens").alias("context"),
        F.sum(F.when(~is_system, F.col("tokens")).otherwise(0)).alias("tokens"))
    system = F.when((F.col("window") > 1) & F.col("context.system").isNotNull(),
                    F.array("context.system.piece"))
    spare = F.least(F.floor(F.col("context.left") * history / budget), F.col("context.left") - F.col("tokens"))
    earlier = F.filter("context.earlier", lambda x: x["before"] >= F.col("context.before") - spare)
    context = F.concat(F.coalesce(system, F.array().cast(gathered.schema["own"].dataType)),
                       F.array_sort(F.transform(earlier, lambda x: x["piece"])))
    spans = F.array().cast("array<struct<first:int,end:int>>")

    def lay_out(state: Column, x: Column) -> Column:
        first = state["at"] + F.length(x["head"])
        end = first + F.length(x["body"])
        span = F.array(F.struct(first.alias("first"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(x["target"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def written(pieces: Column) -> Column:
        return F.array_join(F.transform(pieces, lambda x: F.concat(x["head"], x["body"], F.lit(END))), "")

    return (gathered.select("conversation", "window", "own", context.alias("context"))
            .select("*", written(F.col("context")).alias("opening"))
            .select(F.col("conversation").alias(conversation), F.col("window").cast("int").alias("window"),
                    F.concat("opening", written(F.col("own"))).alias("formatted"),
                    F.size("context").alias("repeated"),
                    F.aggregate("own", F.struct(F.length("opening").alias("at"), spans.alias("spans")),
                                lay_out)["spans"].alias("targets")))


def read_turns(formatted: Column, repeated: Column) -> Column:
    """Roles and texts of the turns of a window that are not repeated."""
    parts = F.split(formatted, r"<\|end\|>\n")
    own = F.slice(parts, repeated + 1, F.size(parts) - 1 - repeated)

    def parse(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.replace(F.substring(head, F.lit(len(START) + 1), F.length(head)), F.lit(BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"))

    return F.transform(own, parse)


def read_targets(formatted: Column, targets: Column) -> Column:
    """Texts of a window that carry loss."""
    return F.transform(targets, lambda x: unescape(
        F.substring(formatted, x["first"] + 1, x["end"] - x["first"])))


def window_digests(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read back from the formatted text."""
    turns = read_turns(F.col("formatted"), F.col("repeated"))
    read = windows.select(
        F.col(conversation), "window", F.length("formatted").cast("long").alias("chars"), turns.alias("turns"),
        F.array_join(read_targets(F.col("formatted"), F.col("targets")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    parts = F.array_sort(F.collect_list(F.struct("window", said.alias("said"), "loss")))
    whole = read.groupBy(conversation).agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"), parts.alias("parts"),
        F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return whole.select(
        conversation, "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
