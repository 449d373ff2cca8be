"""Enrichment through an API client, spread over the cluster.

Every commander row (selected before, as filters do not pass through a Python function) is
sent to 13 client methods by name.  Each call gets at most ``max_attempts`` attempts with
exponential waits, and only HTTP errors are retried.  An exhausted call raises
:class:`RetryExhausted`, which fails the task and so the job; any other exception propagates
at once.  Replies are returned as JSON text columns (``F.from_json`` downstream), all other
columns unchanged.

A client either serves a whole task (:func:`enrich_with_client`), or is made from the rows of
a second table that belong to one name (:func:`enrich_with_client_of`), such as a call log to
be replayed: both sides meet in one task, which holds no other names.

Side effects and lazy evaluation: every action re-runs the calls, so write
the result once (a :class:`~deckmart.sinks.table_store.TableStore` stage) and
read that copy for further destinations.  Task retries can repeat calls, so
clients must tolerate repeats; the number of partitions bounds the number of
concurrent clients.
"""

from __future__ import annotations

import json
import time
import urllib.error
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckmart.schemas import API_METHODS

try:
    from requests import HTTPError as _RequestsHTTPError
    HTTP_ERRORS: tuple[type[BaseException], ...] = (urllib.error.HTTPError,
                                                    _RequestsHTTPError)
except ImportError:
    HTTP_ERRORS = (urllib.error.HTTPError,)

#: What one commander was answered: replies and tries per method, and what ended the calls.
ANSWERS = "answers array<struct<method:string,reply:string,tries:bigint>>, error string"
_ANSWERS_TYPE = pa.list_(pa.struct([("method", pa.string()), ("reply", pa.string()), ("tries", pa.int64())]))


class RetryExhausted(RuntimeError):
    """A client call still failed with an HTTP error after the last attempt."""


class JsonText(str):
    """A reply that a client returns as JSON text, to be kept as it is."""


def call_with_retry(client, method: str, card_name: str, max_attempts: int = 3,
                    retry_on: tuple[type[BaseException], ...] = HTTP_ERRORS,
                    sleep: Callable[[float], None] = time.sleep, first_wait: float = 1.0):
    """``client.<method>(card_name)``, retried on ``retry_on`` with waits 1 s, 2 s, ..."""
    for attempt in range(1, max_attempts + 1):
        try:
            return getattr(client, method)(card_name)
        except retry_on as exc:
            if attempt == max_attempts:
                raise RetryExhausted(
                    f"{method}({card_name!r}) failed after {attempt} attempts") from exc
            sleep(first_wait * 2 ** (attempt - 1))
    raise RetryExhausted(f"{method}({card_name!r}) made no attempt")


@dataclass
class CountedCalls:
    """Passes calls on to a client and counts them by method."""

    client: object
    tries: dict[str, int] = field(default_factory=dict)

    def __getattr__(self, method: str):
        call = getattr(self.client, method)

        def counted(card_name: str):
            self.tries[method] = self.tries.get(method, 0) + 1
            return call(card_name)

        return counted


@dataclass(frozen=True)
class Asking:
    """How a commander is asked about: the methods, and when a call is tried again."""

    methods: Sequence[str] = tuple(API_METHODS)
    max_attempts: int = 3
    retry_on: tuple[type[BaseException], ...] = HTTP_ERRORS
    sleep: Callable[[float], None] = time.sleep
    #: Return what ended the calls beside the replies, instead of raising it.
    keep_errors: bool = False

    def answers(self, client: object, card_name: str) -> tuple[list[dict], str | None]:
        """The replies to all methods; fewer, and the error, when the calls ended early."""
        counted, found = CountedCalls(client), []
        try:
            for method in self.methods:
                reply = call_with_retry(counted, method, card_name, self.max_attempts, self.retry_on, self.sleep)
                text = reply if reply is None or isinstance(reply, JsonText) else json.dumps(reply, ensure_ascii=False)
                found.append({"method": method, "reply": text, "tries": counted.tries[method]})
        except Exception as exc:
            if not self.keep_errors:
                raise
            return found, f"{type(exc).__name__}: {exc}"
        return found, None

    def added(self, rows: pa.Table | pa.RecordBatch, names: str, client: object, stop_early: bool = False):
        """The rows with ``ANSWERS`` columns; with ``stop_early``, none is asked after an error."""
        answers, errors = [], []
        for name in rows.column(names).to_pylist():
            if stop_early and errors and errors[-1]:
                found, error = [], "not asked after an error"
            else:
                found, error = self.answers(client, name)
            answers.append(found)
            errors.append(error)
        columns = [*rows.columns, pa.array(answers, _ANSWERS_TYPE), pa.array(errors, pa.string())]
        return type(rows).from_arrays(columns, names=[*rows.schema.names, "answers", "error"])


def _ddl(rows: DataFrame) -> T.StructType:
    return T.StructType(rows.schema.fields + T._parse_datatype_string(ANSWERS).fields)


def _spread(rows: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Deal rows out by a fixed count: adaptive execution would merge the few, costly rows."""
    count = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(count, *keys)


def ask_client(rows: DataFrame, client_factory: Callable[[], object], asking: Asking = Asking(),
               name_column: str = "name", partitions: int | None = None) -> DataFrame:
    """Add the ``ANSWERS`` of a client that is made once per task, on the executor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            yield asking.added(batch, name_column, client, stop_early=True)

    return _spread(rows, partitions).mapInArrow(run, _ddl(rows))


def ask_client_of(rows: DataFrame, context: DataFrame, client_factory: Callable[[list[dict]], object],
                  asking: Asking = Asking(), name_column: str = "name", context_name: str = "card_name",
                  partitions: int | None = None) -> DataFrame:
    """Add the ``ANSWERS`` of clients that each know the ``context`` rows of one name."""
    def run(own: pa.Table, known: pa.Table) -> pa.Table:
        if not own.num_rows:
            return asking.added(own, name_column, None)
        return asking.added(own, name_column, client_factory(known.to_pylist()))

    return (_spread(rows, partitions, name_column).groupBy(name_column)
            .cogroup(_spread(context, partitions, context_name).groupBy(context_name))
            .applyInArrow(run, _ddl(rows)))


def output_column(method: str) -> str:
    """The reply column of a method: its name without ``get_``."""
    return method.removeprefix("get_")


def reply_columns(asked: DataFrame, methods: Sequence[str] = API_METHODS) -> DataFrame:
    """Replace ``ANSWERS`` by one JSON text column per method and ``calls``, the tries made."""
    replies = [F.col("answers")[i]["reply"].alias(output_column(m)) for i, m in enumerate(methods)]
    calls = F.aggregate("answers", F.lit(0).cast("bigint"), lambda n, a: n + a["tries"])
    return asked.select(*[c for c in asked.columns if c not in ("answers", "error")], *replies,
                        calls.alias("calls"))


def enrich_with_client(rows: DataFrame, client_factory: Callable[[], object],
                       asking: Asking = Asking(), partitions: int | None = None) -> DataFrame:
    """Add the client's 13 replies for the row's name, and the number of ``calls`` made.

    ``client_factory`` runs once per task on the executor, so the client need
    not be picklable; the factory itself is shipped with the task.
    """
    return reply_columns(ask_client(rows, client_factory, asking, partitions=partitions), asking.methods)


def enrich_with_client_of(rows: DataFrame, context: DataFrame, client_factory: Callable[[list[dict]], object],
                          asking: Asking = Asking(), partitions: int | None = None) -> DataFrame:
    """As :func:`enrich_with_client`, with a client for each name, made from its ``context`` rows."""
    return reply_columns(ask_client_of(rows, context, client_factory, asking, partitions=partitions),
                         asking.methods)


class ReplayedCalls:
    """A client that answers as the logged attempts of one commander name did.

    Try n of a method returns the body of the logged attempt n that succeeded; it raises an
    HTTP error when that attempt only failed, and ``LookupError`` when none was logged.  Tries
    count anew after every success, so commanders that share a name get the same answers.
    """

    def __init__(self, rows: list[dict]):
        self.logged: dict[tuple[str, int], tuple] = {}
        self.tries: dict[str, int] = {}
        for row in rows:
            key = row["method"], row["attempt"]
            rank = row["http_status"] != 200, row["requested_at"], row["call_id"]
            if key not in self.logged or rank < self.logged[key][0]:
                self.logged[key] = rank, row["http_status"], row["body"]

    def __getattr__(self, method: str):
        def call(card_name: str) -> JsonText | None:
            self.tries[method] = attempt = self.tries.get(method, 0) + 1
            if (method, attempt) not in self.logged:
                raise LookupError(f"no attempt {attempt} of {method}({card_name!r}) was logged")
            _, status, body = self.logged[method, attempt]
            if status != 200:
                raise urllib.error.HTTPError(f"{method}/{card_name}", status, "replayed failure", {}, None)
            self.tries[method] = 0
            return None if body is None else JsonText(body)
        return call


def replies_as_outcomes(enriched: DataFrame, methods: Sequence[str] = API_METHODS,
                        name_column: str = "name") -> DataFrame:
    """Reshape client replies to the call-outcome shape (one row per name and method).

    Lets the same unnesting and publishing code serve replies from a live
    client and replies chosen from a call log.  Each reply counts as a first
    attempt that succeeded.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("method"), F.col(output_column(m)).alias("body"))
                      for m in methods])
    # commanders sharing a name got the same replies; keep one row per (name, method)
    return (enriched.select(F.col(name_column).alias("card_name"), F.explode(pairs).alias("r"))
            .select("card_name", F.col("r.method").alias("method"),
                    F.lit(1).alias("attempts_used"), F.lit(True).alias("succeeded"),
                    F.col("r.body").alias("body"),
                    F.array().cast("array<int>").alias("failed_statuses"))
            .dropDuplicates(["card_name", "method"]))
