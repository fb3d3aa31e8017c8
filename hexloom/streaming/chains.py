"""Entry point for running the decoding streams of multiple chains."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from hexloom.functions.sql import named
from hexloom.operators.joins import union_all
from hexloom.sources.lake import Lake
from hexloom.sources.registry import CHAINS, find_model
from hexloom.sources.scratch import output_folder
from hexloom.streaming.decoded import DecodedLogs, DecodedTraces, DecodedTransactions
from hexloom.streaming.fragments import RefreshingLayouts

DECODED_STREAMS = {
    job_class.entity.name: job_class
    for job_class in (DecodedTransactions, DecodedLogs, DecodedTraces)
}

_POLL_SECONDS = 1


class ChainStreams:
    """Runs one stream per selected chain and model, writing to ``root/<chain>/<model>``.

    Each stream has its own table and checkpoint, so chains are isolated and any subset can be
    resumed later. Source and target table names come from the lake's settings.
    """

    def __init__(
        self,
        lake: Lake,
        root: str | None = None,
        chains: Sequence[str] = CHAINS,
        models: Sequence[str] = tuple(DECODED_STREAMS),
    ):
        if not chains or not models or not set(models) <= set(DECODED_STREAMS):
            raise ValueError(
                f"Choose at least one chain and some of the models {list(DECODED_STREAMS)}"
            )
        root, selected_models = output_folder(lake.spark, root), [
            find_model(chain, name) for chain in chains for name in models
        ]
        layouts = {
            model.entity.catalogue: RefreshingLayouts(lake, model.entity.catalogue)
            for model in selected_models
        }
        self.jobs = [
            DECODED_STREAMS[model.name](
                lake,
                f"{root}/{model.chain}/{model.name}",
                model.chain,
                layouts[model.entity.catalogue],
            )
            for model in dict.fromkeys(selected_models)
        ]

    def run(self, streaming_lake: Lake, **trigger) -> None:
        """Run all streams concurrently until they terminate. If one fails, the others are stopped."""
        with ExitStack() as stack:
            queries = []
            for job in self.jobs:
                queries.append(job.start(streaming_lake, **trigger))
                stack.callback(queries[-1].stop)
            while queries:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def catch_up(self, streaming_lake: Lake) -> None:
        """Process all currently available files, then stop."""
        self.run(streaming_lake, availableNow=True)

    def block_figures(self) -> DataFrame:
        """Return row, transaction and decoded row counts, plus distinct signatures, per chain, model and block."""
        columns = [
            "block_hash",
            "block_number",
            "transaction_hash",
            "is_decoded",
            "hashable_signature",
        ]
        combined_df = union_all(
            job.read().selectExpr(
                f"'{job.model.chain}' AS chain",
                f"'{job.model.name}' AS model",
                *columns,
            )
            for job in self.jobs
        )
        return combined_df.groupBy("chain", "model", "block_hash").agg(
            *named(
                block_number="bigint(max(block_number))",
                row_count="count(*)",
                transactions="count(DISTINCT transaction_hash)",
                decoded_count="count_if(is_decoded)",
                signatures="sort_array(collect_set(hashable_signature))",
            )
        )
