"""Groups of spelling variants: words that differ in one letter from a much more frequent word.

Near words are found in a trie that is a table of edges.  Each word starts as a state (word,
what is left of it, node, edits) at the root; joining states with edges moves all words one
edge down at once, and a word may leave its own path once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import written

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as the words that it stands for.
MORE_FREQUENT = 2
#: Ends each word in the trie, so that no word is the beginning of another.
END = "\0"


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) of every run of LETTERS, with A-Z in lower case.  A null text has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    run = F.col("run")
    ascii_only = F.octet_length(run) == F.char_length(run)
    word = F.when(ascii_only, F.lower(run)).otherwise(F.translate(run, upper, upper.lower()))
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.select("id", word.alias("word"))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    long = words.where(F.char_length("word") >= least_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _common_start(a: Column, b: Column) -> Column:
    """What two different strings begin with, neither being the beginning of the other."""
    letters = lambda c: F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    differ = F.array_position(F.zip_with(letters(a), letters(b), lambda x, y: x.eqNullSafe(y)), False)
    return F.left(a, (differ - 1).cast("int"))


def _edges(states: DataFrame) -> DataFrame:
    """The edges below the nodes of one level, from the words that are there without an edit.

    An edge's label is all that its words have in common.  A node is named by the least word
    below it; ``only`` marks an edge with one word.
    """
    own = states.where("edits = 0").groupBy("node", F.left("rest", F.lit(1)).alias("letter"))
    least = own.agg(F.min("rest").alias("first"), F.max("rest").alias("last"), F.min("word").alias("child"), (F.count("*") == 1).alias("only"))
    label = F.when(F.col("only"), F.col("first")).otherwise(_common_start(F.col("first"), F.col("last")))
    return least.select("node", "letter", label.alias("label"), "child", "only")


def _moved(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge down.

    A word without an edit keeps to its own path or, once ``wait`` letters lie behind it,
    takes another edge: that edge's letter stands for its next letter (found from the
    smaller letter only) or is put before it.  After an edit only its own path is left.
    """
    letter, rest = F.left("rest", F.lit(1)), F.col("rest")
    own = letter == F.col("letter")
    may_edit = (F.col("edits") == 0) & (F.col("wait") <= 0) & (F.col("letter") != END)
    met = states.join(edges, "node").where(own | may_edit)
    tail = F.substring("label", 2, 2**30)
    way = lambda after, label, edits: F.struct(after.alias("after"), label.alias("must"), edits.cast("byte").alias("edits"))
    replaced, added = way(F.substring(rest, 2, 2**30), tail, F.lit(1)), way(rest, tail, F.lit(1))
    ways = F.when(own, F.array(way(rest, F.col("label"), F.col("edits")))).when((letter != END) & (letter < F.col("letter")), F.array(replaced, added)).otherwise(F.array(added))
    to = met.select("word", F.col("child").alias("node"), "only", (F.col("wait") - F.char_length("label")).alias("wait"), F.inline(ways))
    return to.where(F.startswith("after", "must")).select(
        "word", F.substring(F.col("after"), F.char_length("must") + 1, F.lit(2**30)).alias("rest"), "wait", "edits", "node", "only"
    )


def near_words(words: DataFrame) -> DataFrame:
    """(id, other) of all pairs of ``words`` (id long, word string) that differ by exactly one
    inserted, deleted or replaced letter, in both directions.

    The edit is either in a word's second half, or in the first half of the word read
    backwards, so each word is looked up both ways and must keep to its own path for the
    first half, where nodes have many edges.  The words must be distinct and without END.
    """
    half = F.floor(F.char_length("word") / 2)
    ways = F.array(
        F.struct((F.col("id") * 2).alias("word"), F.concat("word", F.lit(END)).alias("rest"), half.cast("int").alias("wait"), F.lit(-1).cast("long").alias("node")),
        F.struct((F.col("id") * 2 + 1).alias("word"), F.concat(F.reverse("word"), F.lit(END)).alias("rest"), (F.char_length("word") - half).cast("int").alias("wait"), F.lit(-2).cast("long").alias("node")),
    )
    states = words.select(F.inline(ways)).withColumn("edits", F.lit(0).cast("byte"))
    found, level = None, 0
    while True:
        edges = _edges(states)
        moved = written(_moved(states, edges if level else F.broadcast(edges)), "trie-states")  # the roots have an edge for each letter
        ended = moved.where("only and edits = 1").select(F.floor(F.col("word") / 2).alias("id"), F.floor(F.col("node") / 2).alias("other"))
        found = ended if found is None else found.unionByName(ended)
        states, level = moved.where("not only").drop("only"), level + 1
        if states.isEmpty():
            return found.unionByName(found.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) from (id, up): where each id ends up.  Each turn doubles the steps taken."""
    up = written(forms, "word-roots")
    while True:
        then = up.select(F.col("id").alias("up"), F.col("up").alias("further"))
        moved = written(up.join(then, "up").select("id", F.col("further").alias("up"), (F.col("further") != F.col("up")).alias("went")), "word-roots")
        up = moved.drop("went")
        if moved.where("went").isEmpty():
            return up.withColumnRenamed("up", "root")


def group_variants(counts: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in ``counts`` (word, n), as count_words()
    returns them.

    ``form`` is the most frequent near word (of equals the first in code-point order) if it is
    MORE_FREQUENT times as frequent, else null; ``root`` is the last form on the way from form
    to form, or the word itself.
    """
    words = written(counts.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    other = words.select(F.col("id").alias("other"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"), F.col("id").alias("up")).alias("candidate"))
    near = near_words(words.select("id", "word")).join(other, "other").groupBy("id").agg(F.count("*").alias("n_near"), F.min("candidate").alias("best"))
    enough = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    rows = words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"), F.when(enough, F.col("best.up")).alias("up"),
    )
    rows = written(rows, "word-forms")
    roots = _roots(rows.select("id", F.coalesce("up", "id").alias("up")))
    names = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    far = roots.where("id != root").join(names, "root").select("id", F.col("root_word"))
    return rows.join(far, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
