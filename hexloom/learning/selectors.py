"""Infer parameter types for selectors without an ABI, using a model trained on selectors that have one.

Every word in the head of a call is assigned a *word class*, such as "address" or "offset to valid text".
The class distribution at one position, over all calls to a selector, predicts its type far better than
any single call: a boolean and a small integer are indistinguishable until a value above one appears.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, lit

from hexloom.functions import abi_types, abi_values, payloads
from hexloom.functions.payloads import WORD
from hexloom.functions.sql import let, named, record
from hexloom.learning.fitting import fit_without_summary
from hexloom.operators.decoding import METHODS, place_parameters, readable_abis
from hexloom.operators.joins import MeasuredFrame, broadcast_if_small, lookup_join
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage

# Classes for words that are not offsets. The first matching pattern takes precedence.
_WORD_CLASS_PATTERNS = {
    "zero": "^0{64}",
    "one": "^0{63}1",
    "byte": "^0{62}",
    "long": "^0{48}",
    "amount": "^0{28}",
    "address": "^0{24}",
    "all_ones": "^f{64}",
    "negative": "^f{16}",
    "left_aligned": "0{16}$",
    "hash": "",
}
_OFFSET_WORD_CLASSES = (
    "empty",
    "addresses",
    "numbers",
    "hashes",
    "text",
    "blob",
    "structure",
)
WORD_CLASSES = (*_WORD_CLASS_PATTERNS, *_OFFSET_WORD_CLASSES)


def classify_head_words(payload: str = "payload") -> str:
    """Build SQL that classifies a payload's head words. The head ends at the earliest offset target.

    A word is treated as an offset if it points to a later word, its ``target``. The data there is classified by
    comparing its length prefix (``announced``) with the number of words before the next target (``room``).
    """

    def read_size(word_index: str) -> str:
        return abi_values.size_at(payload, f"int({word_index}) * {WORD} + 1")

    def read_digits(word_index: str, length: str = str(WORD)) -> str:
        return abi_values.digits_at(payload, f"int({word_index}) * {WORD} + 1", length)

    num_words = f"(length({payload}) div {WORD})"
    offset_target = let(
        "bytes",
        read_size("nth"),
        f"IF(bytes % 32 = 0 AND bytes > 32 * nth AND bytes < 32 * {num_words}, bytes div 32, NULL)",
    )
    pattern_cases = " ".join(
        f"WHEN word RLIKE '{pattern}' THEN '{name}'"
        for name, pattern in _WORD_CLASS_PATTERNS.items()
    )
    available_words = f"coalesce(array_min(filter(head, other -> other > target)), {num_words}) - target - 1"
    offset_class = f"""CASE
        WHEN announced = 0 AND room = 0 THEN 'empty'
        WHEN announced = room AND {read_digits("target + 1")} RLIKE '^0{{28}}' THEN 'numbers'
        WHEN announced = room AND {read_digits("target + 1")} RLIKE '^0{{24}}' THEN 'addresses'
        WHEN announced = room AND room > 1 THEN 'hashes'
        WHEN (announced + 31) div 32 != room THEN 'structure'
        WHEN is_valid_utf8(string(unhex({read_digits("target + 1", "int(2 * announced)")}))) THEN 'text'
        ELSE 'blob' END"""
    word_class = f"""IF(target IS NULL, {let("word", read_digits("nth"), f"CASE {pattern_cases} END")},
                  {let("announced", read_size("target"), let("room", available_words, offset_class))})"""
    head_targets = let(
        "targets",
        f"transform(array_repeat(0, int({num_words})), (zero, nth) -> {offset_target})",
        f"slice(targets, 1, int(coalesce(array_min(targets), {num_words})))",
    )
    return let("head", head_targets, f"transform(head, (target, nth) -> {word_class})")


def build_word_profiles(traces: DataFrame) -> DataFrame:
    """Compute the class distribution per selector and head ``word``, over the distinct payloads that have that word.

    ``holders`` counts those payloads, and ``payloads`` counts all of the selector's, of any width. ``width`` is the
    number of words present in at least half of them; ``width_share`` is the fraction with exactly that width.
    Every selector also has a sentinel row for word -1, so selectors without parameters are retained.
    """
    calls = traces.filter(
        f"type NOT IN ('CREATE', 'CREATE2') AND {payloads.complete_selector()} IS NOT NULL"
    )
    distinct_calls = calls.selectExpr(
        f"{payloads.selector()} AS selector", f"{payloads.call_digits()} AS payload"
    ).distinct()
    class_shares = {
        word_class: f"count_if(look = '{word_class}') / count(*)"
        for word_class in WORD_CLASSES
    }
    profiles = stage(
        distinct_calls.selectExpr(
            "selector",
            f"posexplode(array_prepend({classify_head_words()}, NULL)) AS (place, look)",
        )
        .groupBy("selector", *named(word="place - 1"))
        .agg(*named(holders="count(*)", **class_shares))
    )
    payload_counts = profiles.filter("word = -1").selectExpr(
        "selector", "holders AS payloads"
    )
    is_frequent = "2 * holders >= payloads"
    widths = (
        lookup_join(profiles, payload_counts, ["selector"])
        .groupBy("selector", "payloads")
        .agg(
            *named(
                width=f"count_if({is_frequent}) - 1",
                width_share=f"(min(IF({is_frequent}, holders, NULL)) - max(IF({is_frequent}, 0, holders))) / payloads",
            )
        )
    )
    return lookup_join(profiles, widths, ["selector"])


def _head_word_type(word_index: str) -> str:
    """Build SQL that resolves a head word's ABI type from the layout in ``parameters``.

    Inline tuples and arrays resolve to their components, since the two are indistinguishable in a payload.
    """

    def find_component(types: str, starts: str, offset: str) -> str:
        component = record(
            type=f"get({types}, nth)", offset=f"wanted - get({starts}, nth)"
        )
        return let(
            "wanted",
            offset,
            let(
                "nth",
                f"size(filter({starts}, start -> start <= wanted)) - 1",
                component,
            ),
        )

    top_level = find_component(
        "parameters.type",
        f"transform(parameters, entry -> entry.head div {WORD})",
        f"bigint({word_index})",
    )
    nested = find_component(
        "shape.parts",
        "shape.starts",
        "coalesce(try_mod(held.offset, shape.stride), held.offset)",
    )
    step = let("shape", "shapes[held.type]", f"IF(NOT shape.indirect, {nested}, held)")
    levels = f"array_repeat(0, {abi_types.depth('parameters.type')})"
    return f"aggregate({levels}, {top_level}, (held, level) -> {step}).type"


def _build_training_examples(
    word_features: DataFrame, known_abis: DataFrame
) -> DataFrame:
    """Return the ``features`` and ``type`` of each head word whose type is consistent across its selector's ABIs."""
    known_words = word_features.join(broadcast_if_small(known_abis), "selector").filter(
        "word BETWEEN 0 AND described_width - 1"
    )
    candidate_labels = known_words.selectExpr(
        "selector", "word", "features", f"{_head_word_type('word')} AS type"
    )
    consensus_labels = candidate_labels.groupBy("selector", "word").agg(
        *named(
            features="any_value(features)",
            type="IF(min(type) = max(type), min(type), NULL)",
        )
    )
    return consensus_labels.filter("type IS NOT NULL")


def unknown_selector_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict parameter types with a random forest for each called selector that has no readable ABI.

    Any type seen in a call with a known ABI can be predicted. ``payloads`` counts the selector's distinct
    payloads of all widths, and ``width_share`` is the fraction with exactly the predicted number of head words.
    ``confidence`` is that fraction times the lowest probability among the predicted types. If there are no
    training examples, every type is ``unknown``.
    """
    lake = Lake.of(spark, data_dir)
    assembler = VectorAssembler(
        inputCols=[*WORD_CLASSES, "holders"], outputCol="features"
    )
    word_features = assembler.transform(build_word_profiles(lake.table("raw_traces")))
    width_expr = f"{abi_types.total_head_words('parameters.type')} AS described_width"
    layouts = place_parameters(readable_abis(lake.fragments("method")), METHODS)
    known_abis = MeasuredFrame(
        layouts.selectExpr(
            "fragment_id AS selector", "shapes", "parameters", width_expr
        )
    ).rows
    examples = stage(_build_training_examples(word_features, known_abis))
    unknown_words = word_features.filter("word < width").join(
        broadcast_if_small(known_abis), "selector", "left_anti"
    )

    if type_names := sorted(
        row.type for row in examples.select("type").distinct().collect()
    ):
        # Declare the number of classes explicitly, because Spark infers at most 100.
        label = (array_position(lit(type_names), col("type")) - 1).cast("double")
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(type_names), 2)}
        }
        train_df = examples.select(
            "features", label.alias("label", metadata=label_metadata)
        )
        model = fit_without_summary(
            RandomForestClassifier(numTrees=30, maxDepth=12, seed=1), train_df
        )
        prediction_columns = {
            "type": lit(type_names)[col("prediction").cast("int")],
            "certainty": array_max(vector_to_array("probability")),
        }
        predictions = model.transform(unknown_words).withColumns(prediction_columns)
    else:
        predictions = unknown_words.selectExpr(
            "*", "'unknown' AS type", "0D AS certainty"
        )
    return predictions.groupBy("selector", "payloads", "width_share").agg(
        *named(
            proposed_types="sort_array(collect_list(struct(word, type)) FILTER (WHERE word >= 0)).type",
            confidence="width_share * min(IF(word < 0, 1D, certainty))",
        )
    )
