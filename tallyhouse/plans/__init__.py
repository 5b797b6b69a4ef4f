"""Utilities for scalable query plans: checked broadcasts, hot-key detection and durable checkpoints."""
