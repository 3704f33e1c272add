"""Start the enrichment stream: ``python -m tagstream --landing DIR --out DIR``.

Reads the wire session log and the wire product changelog (from a landing
folder, or from Kafka topics with ``--kafka-servers``), holds the newest product
version per key beside the checkpoint, and writes keyed, framed enriched lookups.  Restarting with the same ``--checkpoint`` resumes after the
last committed batch.
"""

from __future__ import annotations

import argparse

from tagstream.plans.wire import enriched_fields
from tagstream.schemas import PRODUCT_SUBJECT, SESSION_SUBJECT
from tagstream.session import build_session
from tagstream.sources import frames as fr
from tagstream.sources.tables import LogSource, landed
from tagstream.streaming import jobs, sinks


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tagstream", description=__doc__.splitlines()[0])
    ap.add_argument("--landing", required=True,
                    help="folder with writer_schemas.parquet (and the wire logs unless Kafka)")
    ap.add_argument("--out", required=True, help="output folder of enriched wire records")
    ap.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    ap.add_argument("--kafka-servers", help="read the logs from Kafka at these servers")
    ap.add_argument("--session-topic", default="CUSTOMER_SESSION")
    ap.add_argument("--product-topic", default="PRODUCT_INFORMATION")
    ap.add_argument("--output-topic", help="write to this Kafka topic instead of --out")
    ap.add_argument("--trigger", default="available-now",
                    help="'available-now' or a processing interval such as '30 seconds'")
    ap.add_argument("--max-files", type=int, default=1000, help="files per log per micro-batch")
    ap.add_argument("--max-records", type=int, default=50_000_000,
                    help="records per Kafka topic per micro-batch")
    args = ap.parse_args(argv)

    spark = build_session(app_name="tagstream-enrich")
    if args.kafka_servers:
        def topic(name):
            return LogSource(fmt="kafka", options=(("kafka.bootstrap.servers", args.kafka_servers),
                                                   ("subscribe", name),
                                                   ("maxOffsetsPerTrigger", str(args.max_records))))
        sessions, products = topic(args.session_topic), topic(args.product_topic)
    else:
        sessions = landed(args.landing, "session_frames")
        products = landed(args.landing, "product_frames")
        sessions = LogSource(sessions.folder, sessions.file_glob, args.max_files)
        products = LogSource(products.folder, products.file_glob, args.max_files)
    if args.output_topic:
        write = sinks.batches_to_kafka(args.output_topic, {"kafka.bootstrap.servers": args.kafka_servers or ""})
    else:
        write = sinks.batches_to_folder(args.out)
    writer = jobs.wire_enrich_stream(
        spark, sessions, products,
        fr.load_registry(spark, args.landing, SESSION_SUBJECT),
        fr.load_registry(spark, args.landing, PRODUCT_SUBJECT),
        enriched_fields(spark, args.landing), args.checkpoint, write)
    with jobs.skipped_records_reported(spark):
        if args.trigger == "available-now":
            sinks.run_to_completion(writer)
        else:
            writer.trigger(processingTime=args.trigger).start().awaitTermination()


if __name__ == "__main__":
    main()
