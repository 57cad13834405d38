"""Call a user-configured language model from Spark tasks."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pkgutil import resolve_name

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from reelspark.session import get_shuffle_partitions

# Config key for a loader function (`package.module:load`) that executors can import. See `LanguageModel.load`.
MODEL_SETTING = "spark.reelspark.languageModel"


@dataclass(frozen=True)
class LanguageModel:
    """A model loader and its retry policy.

    `load` is called once per task and returns a function that maps a prompt to a reply. Calls that raise or return an
    empty or unparseable reply are retried with exponential backoff, starting at `backoff_s` seconds and doubling.
    """

    load: Callable[[], Callable[[str], str]]
    attempts: int = 3
    backoff_s: float = 2.0


def get_configured_model(spark: SparkSession) -> LanguageModel | None:
    loader_name = spark.conf.get(MODEL_SETTING, None)
    return LanguageModel(lambda: resolve_name(loader_name)()) if loader_name else None


def _generate_with_retries(
    generate: Callable[[str], str],
    parse_reply: Callable[[str], str],
    prompt: str,
    max_attempts: int,
    backoff_s: float,
) -> tuple:
    error = None
    for attempt in range(1, max_attempts + 1):
        if error:
            time.sleep(backoff_s * 2 ** (attempt - 2))
        try:
            reply = (raw_reply := generate(prompt)) and parse_reply(raw_reply)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            continue
        if reply:
            return reply, attempt, None
        error = "Empty reply"
    return None, max_attempts, error


def complete(
    df: DataFrame,
    prompt: Column,
    model: LanguageModel,
    parse_reply: Callable[[str], str] = str,
) -> DataFrame:
    """Run each row's prompt and add the `reply`, the number of `attempts`, and the last `error` if all attempts failed.

    `parse_reply` converts the raw model output into the reply and raises if the output is invalid.
    """
    load = model.load
    max_attempts = model.attempts
    backoff_s = model.backoff_s

    @pandas_udf("reply string, attempts int, error string")
    def generate_replies(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        generate = load()
        for prompts in batches:
            results = [
                _generate_with_retries(
                    generate, parse_reply, text, max_attempts, backoff_s
                )
                for text in prompts
            ]
            yield pd.DataFrame(results, columns=["reply", "attempts", "error"])

    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned_df.withColumn(
        "result", generate_replies.asNondeterministic()(prompt)
    ).select(*df.columns, "result.*")
