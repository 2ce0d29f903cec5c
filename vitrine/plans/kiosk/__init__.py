"""Jobs for kiosk uploads, detections and the share log."""
