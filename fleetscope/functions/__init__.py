"""Column expressions: message codec, driving rules and UTC helpers."""
