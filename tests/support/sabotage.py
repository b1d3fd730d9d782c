"""Fault injection that simulates executor loss while a job is running."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_executors(spark, every_seconds=0.3, times=8):
    """Simulate executor loss by periodically dropping shuffle outputs and cached RDD blocks.

    Local mode has a single executor that cannot be killed, so its state is discarded instead.
    """
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    stop_event = threading.Event()

    def inject_faults():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs().keys():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
