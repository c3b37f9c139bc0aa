"""Tests for reading manually maintained config files."""

import yaml

from newsdrift.sources.config import read_universe


def test_yaml_config_is_cached_until_content_changes(spark, tmp_path, monkeypatch):
    config_path = tmp_path / "tickers.yaml"
    original_load = yaml.load
    parsed_texts = []
    monkeypatch.setattr(
        yaml,
        "load",
        lambda text, loader: parsed_texts.append(text) or original_load(text, loader),
    )
    for ticker in ("FIRST", "FIRST", "FIRST", "LATER"):
        config_path.write_text(f"universe: [{ticker}]")
        assert [
            row.ticker for row in read_universe(spark, str(config_path)).collect()
        ] == [ticker]
    assert parsed_texts == ["universe: [FIRST]", "universe: [LATER]"]
