"""The recommended session settings reach a new session, with caller settings on top."""

from __future__ import annotations

import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Run in a separate process: a new session there cannot alter the shared test session.
PROBE = """
import json
from tallyhouse import session
spark = session.builder(
    "settings-probe", master="local[1]",
    conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "16",
          "spark.executorEnv.PROBE_FLAG": "on"},
).getOrCreate()
conf = spark.sparkContext.getConf()
print(json.dumps({
    "partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    "skew": spark.conf.get("spark.sql.adaptive.skewJoin.enabled"),
    "zone": spark.conf.get("spark.sql.session.timeZone"),
    "env": conf.get("spark.executorEnv.PROBE_FLAG"),
    "app": conf.get("spark.app.name"),
}))
spark.stop()
"""


def test_builder_applies_recommended_then_caller_settings():
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")])))
    out = subprocess.run([sys.executable, "-c", PROBE], capture_output=True, text=True, env=env,
                         timeout=300, check=True)
    got = json.loads(out.stdout.strip().splitlines()[-1])
    assert got == {"partitions": "16", "skew": "true", "zone": "UTC", "env": "on", "app": "settings-probe"}
