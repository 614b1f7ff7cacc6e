"""Parse landed JSON, HTML and encrypted payloads into typed fixture and odds rows."""
