import os
from pathlib import Path

# Python workers import the library too, whatever folder the tests start in.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))
