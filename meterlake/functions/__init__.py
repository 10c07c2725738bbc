"""Column expressions for timestamps, meter registers, thermometer payloads and display rules."""
