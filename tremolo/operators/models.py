"""Model checkpoints as tables: parse, flatten, validate, and resolve load requests.

A checkpoint is one JSON object. Its layers are the root's entries, or the entries under
``"seq"`` when that is the root's only key. A layer key is ``{index}_{kind}`` and its
parameters map names to JSON text: a scalar, a vector, a matrix stored ``[in][out]``, a
quoted string or null. Parsing stays in Spark (``from_json`` twice, then ``posexplode``)
so any number of checkpoint files is handled like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Network input width and number of output classes.
INPUT_WIDTH = 16
OUTPUT_WIDTH = 2

#: Checkpoint file names, by model family, with the time-step count inserted as text.
DIRECT_PREFIX = "SynNet_kaggle_"
DIRECT_SUFFIX = "timesteps_20epochs.json"
CONVERTED_PREFIX = "converted_rp_model_20epochs_"
CONVERTED_SUFFIX = "timesteps_kaggle.json"
ANN_FILE = "ann_test_kaggle.json"
#: The spiking checkpoint scored when none is requested.
DEFAULT_SNN_FILE = "converted_rp_model_20epochs_50timesteps_kaggle.json"
#: Request mode that selects the directly trained spiking network; any other the converted one.
DIRECT_MODE = "train"


def family(file_name: Column) -> Column:
    return (
        F.when(file_name.startswith("SynNet_"), "direct")
        .when(file_name.startswith("converted_"), "converted")
        .otherwise("ann")
    )


def timesteps_of(file_name: Column) -> Column:
    """The integer just before ``timesteps`` in the name; NULL for the conventional network."""
    digits = F.regexp_extract(file_name, r"(\d+)timesteps", 1)
    return F.when((family(file_name) != "ann") & (digits != ""), digits.cast("int"))


def parse_checkpoints(files: DataFrame) -> DataFrame:
    """Per file: ``parses``, ``layers`` (map of layer key -> parameter map) and ``n_layers``."""
    # As the only element of an array, the whole body has to be one JSON value.
    strict = {"allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<string>", strict)
    parses = F.coalesce(F.size(whole) == 1, F.lit(False))
    root = F.when(parses, F.from_json(F.col("body"), "map<string,string>", strict))
    only_seq = (F.size(root) == 1) & F.map_contains_key(root, "seq")
    layer_text = F.when(only_seq, F.element_at(root, F.lit("seq"))).otherwise(F.col("body"))
    layers = F.from_json(layer_text, "map<string,map<string,string>>")
    return files.select(
        "file_name",
        parses.alias("parses"),
        F.when(root.isNotNull(), layers).alias("layers"),
    ).withColumn("n_layers", F.when(F.col("parses"), F.when(F.col("layers").isNull(), 0).otherwise(F.size("layers"))).cast("int"))


def _numeric_matrix(text: Column) -> Column:
    """JSON text as ``array<array<double>>``: a matrix as is, a vector as n x 1, a scalar as 1 x 1.

    Strings, booleans and nulls give NULL.
    """
    t = F.trim(text)
    return (
        F.when(t.startswith("[["), F.from_json(t, "array<array<double>>"))
        .when(t.startswith("["), F.transform(F.from_json(t, "array<double>"), lambda x: F.array(x)))
        .when(t.try_cast("double").isNotNull(), F.array(F.array(t.try_cast("double"))))
    )


def layer_parameters(parsed: DataFrame) -> DataFrame:
    """Long form: ``file_name, layer, kind, param, matrix`` for every numeric parameter."""
    layers = parsed.where("parses").select("file_name", F.explode("layers").alias("layer_key", "params"))
    params = layers.select(
        "file_name",
        F.substring_index("layer_key", "_", 1).cast("int").alias("layer"),
        F.expr("substr(layer_key, instr(layer_key, '_') + 1)").alias("kind"),
        F.explode("params").alias("param", "text"),
    )
    return params.withColumn("matrix", _numeric_matrix(F.col("text"))).where(F.col("matrix").isNotNull()).drop("text")


def shape_check(params: DataFrame) -> DataFrame:
    """Per parsed file: ``shapes_chain`` of its Linear weights in layer order (16 in, 2 out)."""
    weights = params.where(F.col("kind").contains("Linear") & (F.col("param") == "weight")).select(
        "file_name",
        F.struct(
            F.col("layer"),
            F.size("matrix").alias("rows"),
            F.coalesce(F.size(F.try_element_at("matrix", F.lit(1))), F.lit(0)).alias("cols"),
        ).alias("shape"),
    )
    per_file = weights.groupBy("file_name").agg(F.array_sort(F.collect_list("shape")).alias("shapes"))
    n = F.size("shapes")
    chained = F.forall(
        F.zip_with(F.slice("shapes", 2, n - 1), F.slice("shapes", 1, n - 1), lambda nxt, prev: nxt["rows"] == prev["cols"]),
        lambda ok: ok,
    )
    return per_file.select(
        "file_name",
        (
            (n > 0)
            & (F.element_at("shapes", 1)["rows"] == INPUT_WIDTH)
            & (F.element_at("shapes", -1)["cols"] == OUTPUT_WIDTH)
            & chained
        ).alias("shapes_chain"),
    )


def validate_checkpoints(files: DataFrame) -> DataFrame:
    """One row per file: ``parses``, ``n_layers``, ``shapes_chain`` and ``valid``."""
    parsed = parse_checkpoints(files)
    shapes = shape_check(layer_parameters(parsed))
    joined = parsed.join(shapes, "file_name", "left")
    chain = F.when(F.col("parses"), F.coalesce(F.col("shapes_chain"), F.lit(False)))
    return joined.select(
        "file_name", "parses", "n_layers", chain.alias("shapes_chain"),
        (F.col("parses") & F.coalesce(chain, F.lit(False))).alias("valid"),
    )


def checkpoint_parameters(files: DataFrame) -> DataFrame:
    """One numeric row per parameter element of every valid checkpoint; invalid files are left out."""
    parsed = parse_checkpoints(files)
    params = layer_parameters(parsed)
    valid = shape_check(params).where("shapes_chain").select("file_name")
    rows = params.join(valid, "file_name", "left_semi").select(
        "file_name", "layer", "kind", "param", F.posexplode("matrix").alias("i", "row")
    ).select("*", F.posexplode("row").alias("j", "value")).where(F.col("value").isNotNull())
    name = F.col("file_name")
    return rows.select(
        name.alias("model_id"),
        family(name).alias("family"),
        timesteps_of(name).alias("timesteps"),
        "layer", "kind", "param",
        F.col("i").cast("int").alias("i"),
        F.col("j").cast("int").alias("j"),
        "value",
    )


def requested_file(mode: Column, timesteps: Column) -> Column:
    """Checkpoint file a request names: ``train`` exactly picks the direct network, anything
    else (NULL too) the converted one; the time-step text is inserted unchanged."""
    direct = F.concat(F.lit(DIRECT_PREFIX), timesteps, F.lit(DIRECT_SUFFIX))
    converted = F.concat(F.lit(CONVERTED_PREFIX), timesteps, F.lit(CONVERTED_SUFFIX))
    return F.when(mode.eqNullSafe(F.lit(DIRECT_MODE)), direct).otherwise(converted)


def resolve_requests(requests: DataFrame, validation: DataFrame) -> DataFrame:
    """Add ``model_file`` and ``found`` (a valid checkpoint of exactly that name exists).

    The catalog side is one row per checkpoint file; it is joined by a size-checked broadcast.
    """
    from tremolo.operators.joins import checked_broadcast

    catalog = validation.where("valid").select(F.col("file_name").alias("model_file"), F.lit(True).alias("_valid"))
    resolved = requests.withColumn("model_file", requested_file(F.col("mode"), F.col("timesteps")))
    return resolved.join(checked_broadcast(catalog), "model_file", "left").withColumn(
        "found", F.coalesce(F.col("_valid"), F.lit(False))
    ).drop("_valid")
