"""Running a streaming job over stored history, to backfill its tables and state."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.settings import Trigger
from dewline.sources.files import Folder
from dewline.sources.table import Batch
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import await_all

Job = Callable[..., StreamingQuery | Iterable[StreamingQuery]]


def replay(
    history: DataFrame, job: Job, warehouse: Warehouse, slices: int = 3, **options
) -> None:
    """Feed rows to one of this package's jobs in order of ``received_at``, in about equal slices.

    Each slice is moved into the stream's inbox whole. The job is then started from its checkpoint,
    with ``options`` as further arguments, takes the slice as one batch and stops. Called again on
    the same warehouse, a replay of the same rows goes on where it was interrupted, and other rows
    are fed in after them.
    """
    spark = warehouse.spark
    work = Folder(spark, f"{warehouse.path}/replays/{job.__name__}")
    source = Batch.of(history, "history").source
    waiting = f"waiting/{source}"
    work.publish_folder(waiting, lambda draft: _write_slices(history, draft, slices))
    work.make("inbox")
    stream = spark.readStream.schema(history.schema).parquet(
        work.child("inbox"), recursiveFileLookup=True
    )

    def catch_up() -> None:
        started = job(
            stream,
            warehouse=warehouse,
            trigger=Trigger(until_caught_up=True),
            **options,
        )
        await_all([started] if isinstance(started, StreamingQuery) else started)

    if work.entries("inbox"):
        catch_up()
    for name in work.entries(waiting):
        if name.startswith("slice="):
            work.publish(
                f"{waiting}/{name}", f"inbox/{source}-{name.removeprefix('slice=')}"
            )
            catch_up()


def _write_slices(history: DataFrame, path: str, slices: int) -> None:
    arrival = "unix_micros(received_at)"
    shares = ", ".join(f"{number / slices}D" for number in range(1, slices + 1))
    ends = history.selectExpr(
        f"percentile_approx({arrival}, array({shares}), 1000)"
    ).first()[0]
    passed = " + ".join(
        ["0", *(f"int({arrival} > {end})" for end in (ends or [])[:-1])]
    )
    sliced = history.selectExpr("*", f"lpad(string({passed}), 6, '0') AS slice")
    sliced.write.partitionBy("slice").parquet(path)
