"""Find credentials in YAML files and configs, and count the files that share each one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import config_text, secrets, yaml_text
from netsieve.functions.arrays import let, evaluate_once
from netsieve.operators import trees
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize

FILE_KEY = ["source", "file"]


def find_in_documents(
    docs: DataFrame, markers: Sequence[str] = secrets.MARKERS
) -> DataFrame:
    """Return ``location``, ``kind`` and ``credential`` for each credential in the JSON ``doc``.

    Kind 'field' is an integer or nonempty string nested at any depth under a sensitive key. Kind
    'url' is a URL password in any other string. A null document yields one row of kind
    'unscanned'. All other columns are passed through.
    """
    doc = F.col("doc")
    kind = F.col("kind")
    text = F.col("text")
    candidate_doc = F.when(
        ~secrets.may_contain_credential(doc, markers), "{}"
    ).otherwise(doc)
    passthrough_cols = docs.drop("doc").columns
    keys = F.split("trail", trees.KEY_SEPARATOR)
    is_sensitive_field = F.exists(keys, lambda key: secrets.is_sensitive(key, markers))
    finding = evaluate_once(
        F.when(kind.isNotNull(), F.col("path")).alias("location"),
        F.when(kind.isNull(), "unscanned")
        .when(is_sensitive_field, "field")
        .otherwise("url")
        .alias("kind"),
        F.when(is_sensitive_field, text)
        .otherwise(secrets.url_password(text))
        .alias("credential"),
    )
    return (
        trees.walk_all_levels(
            docs.select(*passthrough_cols, evaluate_once(candidate_doc.alias("doc")))
        )
        .filter(kind.isNull() | kind.isin("string", "integer"))
        .select(*passthrough_cols, finding)
        .filter((kind == "unscanned") | (F.col("credential") != ""))
    )


def in_yaml_files(
    files: DataFrame, markers: Sequence[str] = secrets.MARKERS
) -> DataFrame:
    """Run ``find_in_documents`` on YAML ``text``, expanding aliases and skipping empty files."""
    text = F.col("text")
    decoded = files.filter(text != "").withColumn("doc", yaml_text.decode(text)["doc"])
    return find_in_documents(decoded.drop("text"), markers)


def in_configs(files: DataFrame, markers: Sequence[str] = secrets.MARKERS) -> DataFrame:
    """Find credentials in each config's ``text``, using the line number as the ``location``.

    Kind 'line' is the word after a line's first sensitive word, unless the line is a description.
    Kind 'url' is a URL password in any other line.
    """
    line = F.col("line")
    passthrough_cols = files.drop("text").columns
    words = F.regexp_extract_all(line, F.lit("[^ ]++"), 0)
    argument = let(words, lambda tokens: _sensitive_argument(tokens, markers))
    return (
        files.filter(secrets.may_contain_credential(F.col("text"), markers))
        .select(
            *passthrough_cols,
            F.posexplode(config_text.lines(F.col("text"))).alias("pos", "line"),
        )
        .filter(secrets.may_contain_credential(line, markers))
        .select("*", evaluate_once(argument.alias("argument")))
        .select(
            *passthrough_cols,
            (F.col("pos") + 1).cast("string").alias("location"),
            F.when(F.isnull("argument"), "url").otherwise("line").alias("kind"),
            F.coalesce("argument", secrets.url_password(line)).alias("credential"),
        )
        .filter(F.col("credential") != "")
    )


def _sensitive_argument(words: Column, markers: Sequence[str]) -> Column:
    """Return the word after the first sensitive word, skipping any encryption type digit."""

    def get_argument(keyword_pos: Column) -> Column:
        first = F.get(words, keyword_pos)
        second = F.get(words, keyword_pos + 1)
        argument = F.coalesce(F.when(first.rlike(r"\A[0-9]\z"), second), first)
        return F.when((keyword_pos > 0) & (F.get(words, 0) != "description"), argument)

    sensitive_flags = F.transform(
        words, lambda word: secrets.is_sensitive(word, markers)
    )
    return let(F.array_position(sensitive_flags, True).cast("int"), get_argument)


def with_file_counts(findings: DataFrame) -> DataFrame:
    """Replace ``credential`` with ``n_files``, the number of files containing the same value.

    Credentials are replaced with keyed hashes in the task that finds them. A skewed credential,
    such as one in a third of all files, is counted with partial aggregation and joined back like
    any other hot key.
    """
    keyed_hash = secrets.make_keyed_hasher()
    hashed = materialize(
        findings.withColumn("credential", keyed_hash(F.col("credential")))
    )
    counts = hashed.groupBy("credential").agg(
        F.count_distinct(*FILE_KEY).alias("n_files")
    )
    return join_lookup(hashed, counts, ["credential"], "left").drop("credential")
