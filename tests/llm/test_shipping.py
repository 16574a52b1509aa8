"""Task code must run on workers that cannot import this package."""

from __future__ import annotations

import pickle
import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from gapline.llm.html_text import main_text
from gapline.llm.minmax_hash import MinMaxHasher, shingle_set
from gapline.llm.quality import extract_passage_features
from gapline.llm.secret_scan import SecretScanner
from gapline.llm.tokenizer import BytePairTokenizer
from tests.llm.corpora import generate_text

WORKER_SCRIPT = """
import pickle, sys
sys.modules["gapline"] = None
pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)
"""


def test_pickled_task_runs_without_importing_package():
    text = generate_text(1, 100)
    tokenizer = BytePairTokenizer.from_file()

    def task():
        return (
            main_text(f"<form><h1>Title</h1><p>{text}"),
            MinMaxHasher().signature(shingle_set(text.encode(), 5)),
            extract_passage_features(text.encode(), 400).tolist(),
            [
                tuple(span)
                for span in SecretScanner({}, 20).spans(text + " " + "0f" * 20)
            ],
            tokenizer.encode_batch(pa.array([text.encode()])).to_pylist(),
        )

    worker = subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT],
        input=cloudpickle.dumps(task),
        capture_output=True,
    )
    assert worker.returncode == 0, worker.stderr.decode()
    assert pickle.loads(worker.stdout) == task()
