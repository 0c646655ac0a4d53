"""Reports keep their key unique when an exchange is listed under several platforms and rows repeat."""

import pytest

from marketlens import jobs

KEYS = {
    "token_registry": ["contract_address", "token_id", "condition_hex", "evt_block_number", "outcome"],
    "sampled_fills": ["evt_tx_hash", "evt_index"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique(spark, odd_dir, name):
    rows = getattr(jobs, name)(spark, odd_dir)
    assert rows.count() == rows.select(*KEYS[name]).distinct().count() > 0
