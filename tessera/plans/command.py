"""Command line: ``python -m tessera.plans.command k workers epochs beta lambda input W H``."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tessera.operators.training import TrainingParams
from tessera.plans.command_jobs import train_files
from tessera.session import ensure_checkpoint_dir


def main(argv: list[str]) -> int:
    if len(argv) != 8:
        print(__doc__, file=sys.stderr)
        return 2
    k, workers, epochs = int(argv[0]), int(argv[1]), int(argv[2])
    beta, lam = float(argv[3]), float(argv[4])
    input_path, w_path, h_path = argv[5], argv[6], argv[7]
    spark = SparkSession.builder.appName("tessera-train").getOrCreate()
    ensure_checkpoint_dir(spark)
    params = TrainingParams(rank=k, num_blocks=workers, epochs=epochs, beta=beta, lam=lam)
    outcome = train_files(spark, input_path, w_path, h_path, params)
    for row in outcome.result.history().orderBy("epoch").collect():
        print(f"epoch {row['epoch']}: loss {row['loss']}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
