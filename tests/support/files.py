import gzip
from collections.abc import Mapping
from pathlib import Path


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write UTF-8 files without newline translation, compressing those whose name ends in ``.gz``."""
    for name, text in contents.items():
        path = folder / name.lstrip("/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def lines_to_text(lines: list[str]) -> str:
    return "".join(f"{line}\n" for line in lines)


def read_sorted_lines(folder: str) -> list[str]:
    """Read the part files under a folder without Spark and return their lines, sorted."""
    part_files = [
        path
        for path in Path(folder).rglob("part-*")
        if "/_" not in path.as_posix().removeprefix(folder)
    ]
    return sorted(
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    )


def snapshot_folder(folder: str) -> dict[Path, bytes]:
    """Return the contents of every file under a folder, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
