"""Edge-case inputs that every corpus operator must handle."""

import pytest

from tests.llm.brute_force import Document
from tests.llm.samples import EDGE_CASE_ROWS


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd_rows", "no_rows"])
def odd_rows(request: pytest.FixtureRequest) -> list[Document]:
    return request.param
