"""Join flux measurements with object positions: exports, audits and storage formats."""
