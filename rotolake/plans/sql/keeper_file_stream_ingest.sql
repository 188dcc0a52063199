SELECT league_id, season, cbs_id, cbs_player_name, cbs_team_name, cbs_team_id, primary_position, salary
FROM ({keeper_history_build}) WHERE cbs_team_id IS NOT NULL OR season >= 2020
