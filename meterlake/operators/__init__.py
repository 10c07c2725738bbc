"""Time series operators that stay parallel under heavy data skew."""
