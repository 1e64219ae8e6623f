-- A new trace row per delivered file: sent by the gate and not withheld by the title check.
:part(ott_files)
SELECT traceid, servicename AS channel_name, partner, :now AS created, 'I' AS ack FROM numbered
