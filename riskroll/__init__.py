"""riskroll: credit-risk analytics on Spark.

Profiles and cleans an application table and its history tables, rolls the
histories up to one feature row per applicant, prunes and encodes the
features, trains and tunes tree classifiers, evaluates and explains them,
and scores new applicants in batch or as a stream.
"""

__version__ = "0.1.0"


def build_id() -> str:
    """A digest of this package's source, so stored artefacts can be matched to the code.

    The corpus operators, which no stored model depends on, are left out.
    """
    import hashlib
    from pathlib import Path

    digest = hashlib.sha1()
    root = Path(__file__).parent
    for path in sorted(root.rglob("*.py")) + sorted(root.rglob("*.sql")):
        if path.is_relative_to(root / "llm"):
            continue
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]
