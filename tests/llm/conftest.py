import pytest

# Made-up texts: nulls, blanks, copies, near copies, shared lines, wide spaces, a long word.
BASE = " ".join(f"word{i}" for i in range(60))
BANNER = "  Subscribe to OUR weekly letter today \t"
TEXTS = [
    None, "", " ", "\n\n", "12345 !!", BASE, BASE, BASE.replace("word30", "changed"), BASE.upper() + " tail",
    f"first\n{BANNER}\nlast", f"{BANNER}\nsecond  text", f"third\n{BANNER.lower()}", f"{BANNER}\n{BANNER}",
    "a  b\tc \n d  \x1c e  ", "x" * 5_000, "short one here", "short one here", "ÉTÉ été 😀😀 naïve " * 30,
    f"passage before {BASE[:200]} and after", "é" * 40 + "è" * 40, "è" * 60,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with an extra column whose name some operators use themselves."""
    rows = [(i * 3, text, "en" if i % 2 else None, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines int").repartition(3)


@pytest.fixture(scope="session")
def texts():
    return {i * 3: text or "" for i, text in enumerate(TEXTS)}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
