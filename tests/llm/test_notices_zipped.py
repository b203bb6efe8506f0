"""The library is sent to executors as a zip file, where the licence texts must be found too."""

import shutil
import subprocess
import sys
from pathlib import Path

import streamlake
from streamlake.llm import notices


def test_licence_texts_are_found_in_a_zip_file(scratch):
    package = Path(streamlake.__file__).parent
    shutil.make_archive(f"{scratch}/library", "zip", package.parent, package.name)
    code = "from streamlake.llm import notices; print(notices.__file__, len(notices.full_texts()))"
    done = subprocess.run([sys.executable, "-c", code], env={"PYTHONPATH": f"{scratch}/library.zip"}, cwd=scratch, capture_output=True, text=True, check=True)
    path, count = done.stdout.split()
    assert "library.zip" in path and int(count) == len(notices.full_texts()) == 13
